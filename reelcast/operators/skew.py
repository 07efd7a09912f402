"""Skew handling: split and filter rows by key without shuffling them.

Keys are matched by their 64-bit hash, which is cheap to look up and has a fixed size regardless of
key length. A hash collision only changes which code path processes a row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reelcast.config import SEED
from reelcast.operators.lineage import materialize_lookup_table

MAX_PREFILTER_KEYS = 1_000_000
BITMAP_WORDS = 2**19

# Expected sample count for a key at the hot-key threshold. At this rate, the probability of missing
# a key with twice as many rows is below 1e-14.
_SAMPLE_HITS_AT_LIMIT = 100


def split_hot_keys(
    rows: DataFrame, key: Sequence[str], threshold: int, origin: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys and hot keys, which have roughly ``threshold`` rows or more.

    The second result is ``None`` if there are no hot keys. They are detected from a sample, since
    a full count would shuffle every key. Sampling only affects routing: all rows of a key end up
    on exactly one side. For exploded rows, ``origin`` may name the ID columns of the source rows,
    which lets Spark sample before the explode.
    """
    if not key:
        return (
            (rows.filter(lit(False)), rows)
            if _exceeds_row_count(rows, threshold - 1)
            else (rows, None)
        )
    fraction = min(1.0, _SAMPLE_HITS_AT_LIMIT / threshold)
    key_hash = xxhash64(lit(SEED), *key)
    if origin:
        sample = rows.filter(F.abs(xxhash64(*origin) / 2.0**63) <= fraction)
    else:
        sample = rows.select(*key).sample(fraction, SEED)
    key_counts = sample.groupBy(key_hash.alias("_route")).count()
    hot_keys = materialize_lookup_table(
        key_counts.filter(col("count") >= fraction * threshold).select("_route")
    )
    if hot_keys.isEmpty():
        return rows, None
    is_hot = key_hash == col("_route")
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )


def _exceeds_row_count(rows: DataFrame, count: int) -> bool:
    """Return whether there are more than ``count`` rows, stopping the scan once that is known."""
    return bool(rows.select().offset(count).take(1))


def anti_join_with_bitmap(
    rows: DataFrame, exclude_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left anti join, shuffling only the rows whose key may be in ``exclude_df``.

    A broadcast bitmap of bounded size acts as a Bloom filter, so all other rows skip the shuffle.
    """
    exclude_keys = exclude_df.select(*key)
    if exclude_keys.dtypes != rows.select(*key).dtypes:
        return rows.join(exclude_keys, list(key), "left_anti").select(*rows.columns)
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_index = pmod(key_hash, lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    bitmap = broadcast(
        exclude_keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    false_positives = rows.join(bitmap, is_bit_set, "left_semi").join(
        exclude_keys, list(key), "left_anti"
    )
    return rows.join(bitmap, is_bit_set, "left_anti").unionByName(false_positives)


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``lookup_df``, if it is small enough to broadcast.

    This is only an optimization: all matching rows are kept, but non-matching rows may remain.
    """
    if _exceeds_row_count(lookup_df, MAX_PREFILTER_KEYS):
        return rows
    cast_keys = [col(name).try_cast(rows.schema[name].dataType) for name in key]
    key_hashes = broadcast(lookup_df.select(xxhash64(*cast_keys).alias("_wanted")))
    return rows.join(key_hashes, xxhash64(*key) == col("_wanted"), "left_semi")
