"""Read raw extracts as nested film records, tagged with their source file and position."""

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelcast.functions.dates import to_utc_ntz
from reelcast.functions.numbers import is_true
from reelcast.operators.lineage import checkpoint
from reelcast.sources.deliveries import (
    EXTRACT_KEY,
    list_deliveries,
    read_records,
    read_sidecars,
)
from reelcast.sources.filesystem import exists, list_input_files
from reelcast.sources.json_arrays import split_json_arrays
from reelcast.sources.json_text import JSON_RECORD, parse_json, unpack_record
from reelcast.sources.schemas import EXTRACT_RECORDS_SCHEMA, EXTRACT_SIDECAR_SCHEMA
from reelcast.sources.tables import load, table_path

# File names in a landing directory. The wildcard matches a stamp shared by an extract and its sidecar.
EXTRACT_FILE_GLOB = "movies_*.json"
SIDECAR_FILE_GLOB = "collection_metadata_*.json"
MERGED_FILE = "movies_merged.json"

MAX_PARSED_BYTES = 32 * 1024 * 1024


class RawExtracts(NamedTuple):
    """Extract records and their file listing, including any sidecar metadata."""

    records: DataFrame
    files: DataFrame


def open_raw_folder(spark: SparkSession, folder: str) -> RawExtracts:
    """Read raw extracts from loaded tables, falling back to landed deliveries, then JSON files."""
    if exists(spark, table_path(folder, "extract_records")):
        return RawExtracts(
            load(spark, folder, "extract_records"), load(spark, folder, "extract_files")
        )
    if deliveries := list_deliveries(spark, folder):
        return _open_deliveries(spark, deliveries)
    texts = read_extract_texts(spark, folder)
    # Checkpoint because jobs scan the records repeatedly, and parsing costs far more than rereading.
    records = checkpoint(select_records(parse_extracts(texts)))
    return RawExtracts(records, list_extracts_with_sidecars(texts, folder))


def _open_deliveries(spark: SparkSession, deliveries: list[str]) -> RawExtracts:
    """Read deliveries, naming each extract so that later batches take precedence in a merge.

    Film IDs are unique within an extract, so they double as ``record_no``.
    """
    file_name = format_string("movies_%019d_%s.json", *EXTRACT_KEY)
    landed_df = read_records(
        spark, deliveries, f"{EXTRACT_RECORDS_SCHEMA}, batch_id bigint, sort_by string"
    )
    records = landed_df.withColumns(
        {"source_file": file_name, "record_no": col("id")}
    ).drop(*EXTRACT_KEY)
    files = read_sidecars(spark, deliveries).select(
        file_name.alias("file_name"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("modified_at"),
        *StructType.fromDDL(EXTRACT_SIDECAR_SCHEMA).names,
    )
    return RawExtracts(records, files)


def parse_extract_stamp(file_name: Column) -> Column:
    """Strip the ``movies_`` prefix and ``.json`` suffix from an extract's file name."""
    return regexp_replace(file_name, r"\Amovies_|\.json\z", "")


def read_extract_texts(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Read one row per extract from a directory or list of files, excluding the merged file."""
    return _read_texts(spark, source, EXTRACT_FILE_GLOB).filter(
        col("file_name") != MERGED_FILE
    )


def parse_extracts(texts: DataFrame) -> DataFrame:
    """Parse extracts into one row per record, or one null ``record_no`` row if a file has none.

    ``is_readable`` is false unless the file is a single complete JSON array of objects. Files over
    ``MAX_PARSED_BYTES`` are streamed and parsed in chunks, so they are never loaded as one value.
    """
    is_large = col("length") > MAX_PARSED_BYTES
    chunks_df = texts.filter(~is_large).selectExpr(
        "file_name", "0 AS first_record_no", "file_text"
    )
    if not texts.filter(is_large).isEmpty():
        chunks_df = chunks_df.unionByName(
            split_json_arrays(texts.filter(is_large), MAX_PARSED_BYTES // 4)
        )
    is_readable = is_true(~F.exists("file_text", isnull))
    arrays_df = parse_json(chunks_df, "file_text", f"array<{JSON_RECORD}>").select(
        col("file_name").alias("source_file"),
        "first_record_no",
        is_readable.alias("is_readable"),
        when(is_readable, col("file_text")).alias("records"),
    )
    exploded_df = arrays_df.select(
        "*", posexplode_outer("records").alias("place", "record")
    ).select(
        "source_file",
        "is_readable",
        (col("first_record_no") + col("place")).cast("long").alias("record_no"),
        "record",
    )
    return unpack_record(exploded_df, "record")


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_extracts`` to rows that contain a record."""
    return parsed_df.filter(col("record_no").isNotNull()).drop("is_readable")


def unreadable_files(texts: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the names of unreadable extracts, including zero-byte files, which scans skip."""
    file_name = url_decode(
        replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
    )
    files_df = (
        list_input_files(texts)
        .filter(file_name != MERGED_FILE)
        .select(file_name.alias("source_file"))
    )
    readable_df = parsed_df.filter(col("is_readable") & (zeroifnull("record_no") == 0))
    return files_df.join(readable_df, "source_file", "left_anti")


def list_extracts_with_sidecars(
    texts: DataFrame, source: str | Sequence[str]
) -> DataFrame:
    """Return each extract's name and modification time, left-joined to its sidecar metadata."""
    files = {path for path in _to_path_list(source) if path.endswith(".json")}
    directories = set(_to_path_list(source)) - files | {
        posixpath.dirname(path) or "." for path in files
    }
    sidecar_texts = _read_texts(
        texts.sparkSession, sorted(directories), SIDECAR_FILE_GLOB
    )
    sidecars_df = parse_json(
        sidecar_texts, "file_text", f"struct<{EXTRACT_SIDECAR_SCHEMA}>"
    ).select(
        regexp_replace("uri", r"/collection_metadata_(?=[^/]*\z)", "/movies_").alias(
            "uri"
        ),
        "file_text.*",
    )
    return (
        texts.select("uri", "file_name", "modified_at")
        .join(sidecars_df, "uri", "left")
        .drop("uri")
    )


def _to_path_list(source: str | Sequence[str]) -> list[str]:
    return [source] if isinstance(source, str) else list(source)


def _read_texts(
    spark: SparkSession, source: str | Sequence[str], pattern: str
) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(_to_path_list(source))
    )
    return files_df.select(
        col("_metadata.file_path").alias("uri"),
        substring_index("path", "/", -1).alias("file_name"),
        to_utc_ntz(col("modificationTime")).alias("modified_at"),
        "length",
        col("content").cast("string").alias("file_text"),
    )
