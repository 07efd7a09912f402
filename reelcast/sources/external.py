"""Readers for files written by external tools: CSV film tables and single-record JSON files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from reelcast.functions.dates import to_utc_ntz, parse_iso_date
from reelcast.functions.numbers import finite_or_null, to_indicator
from reelcast.operators.lineage import checkpoint, materialize_lookup_table
from reelcast.operators.ordering import with_preceding_sums
from reelcast.sources.schemas import FILM_TYPES

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"


def import_films_csv(
    spark: SparkSession, path: str, id_column: str = "film_id"
) -> DataFrame:
    """Read a film table from a CSV file or directory, returning one row per record.

    Columns are resolved by name from each file's header, in any order. Unknown columns are ignored;
    missing columns, empty fields and unparseable numbers or dates become null. Integers may be
    formatted like "10.0", as written by tools without nullable integers, and dates may include a
    time component.
    """
    records = _read_csv_records(spark, path)
    source_columns = [id_column if name == "film_id" else name for name in FILM_TYPES]
    field_positions = transform(
        lit(source_columns), lambda name: array_position("fields", name).cast("int")
    )
    headers = materialize_lookup_table(
        records.filter("line = 0").select("file", field_positions.alias("places"))
    )
    data_rows = records.filter("line > 0").join(headers, "file")
    raw_values = transform(
        "places", lambda pos: nullif(get("fields", pos - 1), lit(""))
    )
    typed_columns = [
        _cast_field(col("texts")[i], dtype)
        for i, dtype in enumerate(FILM_TYPES.values())
    ]
    return (
        data_rows.select(raw_values.alias("texts"))
        .select(typed_columns)
        .toDF(*FILM_TYPES)
    )


def _read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse each CSV record into ``fields``, with its source ``file`` and first ``line`` number.

    Spark's CSV reader assigns a whole file to one task in multiline mode. This reader keeps files
    splittable: a line continues a record if an odd number of quotes precedes it in its file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
        regexp_count("value", lit('"')).alias("quotes"),
        "value",
    )
    line_counters = {"line": lit(1), "earlier_quotes": col("quotes")}
    lines = checkpoint(
        with_preceding_sums(lines, ["file"], ["position"], line_counters)
    )
    ends_record = (col("earlier_quotes") + col("quotes")) % 2 == 0
    is_single_line = ends_record & (col("earlier_quotes") % 2 == 0)

    record_counter = {"record": to_indicator(ends_record)}
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    multiline_records = (
        with_preceding_sums(
            lines.filter(~is_single_line), ["file"], ["line"], record_counter
        )
        .groupBy("file", "record")
        .agg(F.min("line").alias("line"), array_join(sorted_lines, "\n").alias("value"))
    )
    records = (
        lines.filter(is_single_line)
        .select("file", "line", "value")
        .union(multiline_records.drop("record"))
    )
    comma_terminated = concat(regexp_replace("value", r"\r\z", ""), lit(","))
    fields = transform(
        regexp_extract_all(comma_terminated, lit(_CSV_FIELD_PATTERN)), _unquote_field
    )
    non_empty_records = records.filter(~col("value").isin("", "\r"))
    return non_empty_records.select("file", "line", fields.alias("fields"))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    text = trim(text)
    if dtype == "date":
        return parse_iso_date(regexp_extract(text, "^[^ T]*", 0))
    if dtype == "double":
        return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast(dtype)))
    # Detect integers from the digits, since any cast would round away a long fractional part.
    integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    is_integer = num_digits - length(integer_part) <= zeroifnull(
        exponent.try_cast("double")
    )
    integer_text = when(
        text.rlike(_DECIMAL_PATTERN) & (is_integer | (num_digits == 0)), text
    )
    return integer_text.try_cast("decimal(38, 0)").try_cast(dtype)


def read_record_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read single-record JSON files as scoring requests, using the path hash as ``request_id``."""
    files = spark.read.format("binaryFile").load(list(paths))
    return files.select(
        xxhash64("path").alias("request_id"),
        to_utc_ntz(col("modificationTime")).alias("received_at"),
        col("content").cast("string").alias("payload"),
    )
