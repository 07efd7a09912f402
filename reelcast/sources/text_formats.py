"""CSV and JSON readers and writers for reports, dashboards and external tools."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when
from pyspark.sql.types import StructType

from reelcast.sources.filesystem import create_file, read_file
from reelcast.sources.versions import new_version, resolve_read_path

# RFC 4180 without whitespace trimming. An explicit lineSep preserves carriage returns in values.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
REPORT_DECIMALS = 4

# Multiline CSV files are not splittable, so cap the rows per file to bound the work per read task.
MAX_ROWS_PER_CSV_FILE = 250_000


def write_csv(rows: DataFrame, path: str, decimals: int | None = None) -> None:
    """Overwrite a CSV output, with a header even if empty. ``decimals`` rounds double columns."""
    if decimals is not None:
        rows = rows.withColumns(
            {
                name: when(col(name).isNotNull(), format_string(f"%.{decimals}f", name))
                for name, dtype in rows.dtypes
                if dtype == "double"
            }
        )
    with new_version(rows.sparkSession, path) as version_dir:
        rows.write.options(**CSV_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE).csv(
            version_dir
        )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or a malformed value."""
    read_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, **read_options)
        .csv(resolve_read_path(spark, path))
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines output, keeping null fields."""
    with new_version(rows.sparkSession, path) as version_dir:
        rows.write.json(version_dir, ignoreNullFields=False)


def write_document(spark: SparkSession, document: Mapping, path: str) -> None:
    """Overwrite a small JSON document, such as a manifest."""
    with new_version(spark, path) as version_dir:
        create_file(
            spark, f"{version_dir}/document.json", json.dumps(document, indent=2)
        )


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``write_document``."""
    return json.loads(
        read_file(spark, f"{resolve_read_path(spark, path)}/document.json")
    )
