"""Load JSON extracts from a landing directory into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators.lineage import checkpoint
from reelcast.session import run_concurrently
from reelcast.sources import extracts
from reelcast.sources.tables import table_path, write_table
from reelcast.sources.text_formats import write_csv


def run_json_load(
    spark: SparkSession, source: str | Sequence[str], raw_dir: str
) -> DataFrame:
    """Parse a directory or list of extracts once and write them to ``raw_dir`` for downstream jobs.

    Writes the ``extract_records`` and ``extract_files`` tables and the ``unreadable_files``
    report. Returns the stored records.
    """
    file_contents = extracts.read_extract_texts(spark, source)
    parsed = checkpoint(extracts.parse_extracts(file_contents))
    records = extracts.select_records(parsed)
    files = extracts.list_extracts_with_sidecars(file_contents, source)
    unreadable = extracts.unreadable_files(file_contents, parsed)
    write_tasks = [
        lambda: write_table(records, table_path(raw_dir, "extract_records")),
        lambda: write_table(files, table_path(raw_dir, "extract_files")),
        lambda: write_csv(unreadable, f"{raw_dir}/unreadable_files"),
    ]
    return run_concurrently(spark, write_tasks)[0]
