"""Test data builders and assertion helpers with floating-point tolerance."""

import csv
import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelcast.operators.lineage import create_local_table
from reelcast.sources import schemas
from reelcast.sources.extracts import RawExtracts


def make_film(
    film_id: int, release_date_iso: str | None = "2020-01-01", revenue=100.0, **columns
) -> dict:
    """Build a row of the film table. Unspecified columns are null."""
    return {
        "film_id": film_id,
        "release_date": release_date_iso and date.fromisoformat(release_date_iso),
        "worldwide_revenue_usd": revenue,
        **columns,
    }


def make_films_df(spark: SparkSession, *films: dict) -> DataFrame:
    return create_local_table(spark, films, schemas.FILMS_SCHEMA)


def make_raw_record(
    film_id: int | None,
    file_name: str = "movies_a.json",
    record_index: int = 0,
    **overrides,
) -> dict:
    """Build a raw record that passes cleaning unless ``overrides`` make it invalid."""
    defaults = {"release_date": "2020-01-01", "revenue": 100.0}
    return {
        "id": film_id,
        "source_file": file_name,
        "record_no": record_index,
        **defaults,
        **overrides,
    }


def make_raw_records_df(spark: SparkSession, *records: dict) -> DataFrame:
    return create_local_table(spark, records, schemas.EXTRACT_RECORDS_SCHEMA)


def make_raw_extracts(
    spark: SparkSession, records: Sequence[dict], modified_days: dict[str, int]
) -> RawExtracts:
    """Build raw extracts with a file listing, each file modified on its given day of January 2025."""
    files = [
        {"file_name": n, "modified_at": datetime(2025, 1, day)}
        for n, day in modified_days.items()
    ]
    listing_schema = (
        f"file_name string, modified_at timestamp_ntz, {schemas.EXTRACT_SIDECAR_SCHEMA}"
    )
    return RawExtracts(
        make_raw_records_df(spark, *records),
        create_local_table(spark, files, listing_schema),
    )


def make_requests_df(
    spark: SparkSession, requests: Iterable[tuple[int, object]]
) -> DataFrame:
    """Build scoring requests from (id, payload) pairs, serializing dicts and lists as JSON."""
    rows = [
        (
            request_id,
            datetime(2026, 1, 1),
            json.dumps(payload) if isinstance(payload, dict | list) else payload,
        )
        for request_id, payload in requests
    ]
    return make_df(spark, schemas.SCORE_REQUESTS_SCHEMA, rows)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a flat DDL schema."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_local_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect the rows into a dict keyed by ``key_cols``, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_job_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the total input ``rows_read`` and ``shuffled_bytes`` of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, metrics = sc.statusTracker(), Counter()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long-running session, Spark evicts skipped stages from the status store.
    for stage_id in filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), shuffled_bytes=stage.shuffleWriteBytes()
        )
    return metrics


def _read_latest_part_files(path: str) -> list[str]:
    latest_version_dir = max(marker.parent for marker in Path(path).glob("v*/_SUCCESS"))
    return [part.read_text() for part in sorted(latest_version_dir.glob("part-*"))]


def read_output_text(path: str) -> str:
    """Read the latest version of a CSV or JSON output as text, without Spark."""
    return "".join(_read_latest_part_files(path))


def read_csv_rows(path: str) -> list[dict]:
    return [
        row
        for part in _read_latest_part_files(path)
        for row in csv.DictReader(io.StringIO(part))
    ]


def read_json_rows(path: str) -> list[dict]:
    return [json.loads(line) for line in read_output_text(path).splitlines()]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        ]
        assert not mismatches, f"{mismatches} differ in row {actual_row}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]
