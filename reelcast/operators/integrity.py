"""Table-level data quality checks and checksums."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    to_json,
    xxhash64,
)


class DataError(ValueError):
    """Raised when the data violates a constraint that the job relies on."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``DataError`` if any required column is missing from the schema. Reads no data."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise DataError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )


def count_duplicate_rows(key: str) -> Column:
    """Build an aggregate that counts rows with a null key or beyond the first for their key."""
    return count("*") - count_distinct(key)


def require_unique_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``DataError`` if the key column contains nulls or duplicates."""
    invalid_count = df.agg(count_duplicate_rows(key)).first()[0]
    if invalid_count:
        raise DataError(
            f"{table_name} has {invalid_count} rows with a null or repeated {key}"
        )


def checksum(columns: Iterable[str]) -> Column:
    """Build an aggregate checksum of all rows that is independent of row order and file layout.

    Rows are hashed as JSON, which ties each value to its column and distinguishes null from an
    empty string. The hashes are summed rather than XORed so that duplicate rows don't cancel out.
    """
    row_json = to_json(struct(*sorted(columns)))
    hash_sums = [
        F.sum(xxhash64(lit(seed), row_json).cast("decimal(38, 0)")) for seed in (1, 2)
    ]
    return sha2(concat_ws(":", count("*"), *hash_sums), 256)
