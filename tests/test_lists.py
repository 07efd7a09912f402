"""Tests for lists stored as delimited strings."""

from itertools import product

from pyspark.sql.functions import col

from reelcast.functions.lists import count_list_entries
from tests.support import make_df


def test_entry_count_matches_python_split(spark):
    tokens = ["", "nan", "nanny", "Šo nan", ";", " "]
    texts = [
        None,
        *(
            "; ".join(entries)
            for n in (1, 2, 3)
            for entries in product(tokens, repeat=n)
        ),
    ]
    df = make_df(spark, "text string", [(text,) for text in texts])
    expected = {
        t: sum(p not in ("", "nan") for p in (t or "").split("; ")) for t in texts
    }
    assert (
        dict(df.select("text", count_list_entries(col("text"))).collect()) == expected
    )
