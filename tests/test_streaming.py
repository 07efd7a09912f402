"""Each stream is fed in parts, stopped and made to replay a batch, which must change nothing."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import rint
from reelcast.features.history import compute_current_entity_stats
from reelcast.functions.revenue import PREDICTED
from reelcast.sources import schemas
from reelcast.sources.tables import write_table
from reelcast.streaming import jobs
from reelcast.streaming.connectors import read_output_table, read_stream
from tests.made_up import make_artifacts_df, make_linear_artifacts, generate_films
from tests.support import (
    assert_same_rows,
    make_film,
    make_films_df,
    make_raw_record,
    make_raw_records_df,
    make_requests_df,
    make_df,
)

PAYLOAD_WITH_RELEASE_DATE = {"id": 1, "release_date": "2030-01-01"}


@pytest.fixture
def deliver(spark, folder):
    """Run a job after each delivery. The last run then loses its commit mark and is run again."""

    def run_job(job, deliveries, *fixed):
        def catch_up():
            stream = read_stream(spark, f"{folder}/inbox", deliveries[0].schema)
            job(stream, *fixed, f"{folder}/output").awaitTermination()

        for delivery in deliveries:
            delivery.write.mode("append").parquet(f"{folder}/inbox")
            catch_up()
        marks = list(
            Path(folder, "output/progress/commits").glob(f"*{len(deliveries) - 1}*")
        )
        assert marks
        for mark in marks:
            mark.unlink()
        catch_up()
        return f"{folder}/output"

    return run_job


def collect_output_rows(spark, output_dir):
    return read_output_table(spark, output_dir).collect()


@pytest.fixture
def record_deliveries(spark):
    first = [
        make_raw_record(1, "b"),
        make_raw_record(2, "b", 1),
        make_raw_record(3, "b", 2, revenue=0.0),
        make_raw_record(4, "b", 3),
    ]
    late = [
        make_raw_record(1, "a", 0, title="Outdated"),
        make_raw_record(3, "a", 1),
        make_raw_record(None, "a", 2),
    ]
    newer = [
        make_raw_record(2, "c", 0, revenue=0.0),
        make_raw_record(4, "c", 1, title="Revised"),
        make_raw_record(5, "c", 2),
    ]
    return [
        make_raw_records_df(spark, *first),
        make_raw_records_df(spark, *late, *newer),
    ]


def test_queue_names_each_film_once_per_extract(spark, deliver):
    def hits(*rows):
        fetched = datetime(2026, 1, 1)
        pages = [
            (batch, ordering, 2010, 1, film_id, fetched)
            for batch, ordering, film_id in rows
        ]
        return make_df(spark, schemas.DISCOVER_HITS_SCHEMA, pages * 20)

    queued = [
        (1, "popularity.asc", 1),
        (1, "popularity.asc", 2),
        (2, "popularity.asc", 1),
    ]
    skipped = [(1, "title.asc", 3), (1, "popularity.asc", None)]
    output = deliver(
        jobs.queue_discovered_films, [hits(queued[0], *skipped), hits(*queued)]
    )
    assert sorted(collect_output_rows(spark, output)) == queued


def test_late_record_is_counted_but_does_not_win(spark, deliver, record_deliveries):
    merged = collect_output_rows(
        spark, deliver(jobs.maintain_merged_records, record_deliveries)
    )
    assert sorted((row.id, row.source_file, row.source_count) for row in merged) == [
        *[(1, "b", 2), (2, "c", 2), (3, "b", 2)],
        *[(4, "c", 2), (5, "c", 1)],
    ]


def test_track_records_follow_release_order_not_arrival(spark, deliver):
    films = make_films_df(spark, *generate_films(90))
    newest_first = [
        films.filter(f"year(release_date) {era} 2017") for era in (">", "<=")
    ]
    records = collect_output_rows(
        spark, deliver(jobs.maintain_track_records, newest_first)
    )
    assert_same_rows(records, compute_current_entity_stats(films).collect())


@pytest.fixture
def request_deliveries(spark):
    # The cut-off payload is made up for the test.
    first = [
        (1, PAYLOAD_WITH_RELEASE_DATE | {"budget": 4, "original_language": "en"}),
        (2, '{"id"'),
    ]
    late = [(3, PAYLOAD_WITH_RELEASE_DATE | {"original_language": "fr"})]
    return [make_requests_df(spark, first * 2), make_requests_df(spark, first + late)]


def test_late_request_revises_its_day(spark, deliver, request_deliveries):
    known = make_film(1, original_language="en")
    too_new = make_film(2, "2022-01-01", original_language="fr")
    output = deliver(
        jobs.monitor_requests, request_deliveries, make_films_df(spark, known, too_new)
    )
    assert [row[1:] for row in collect_output_rows(spark, output)] == [(3, 1, 1, 4, 1)]


def test_each_request_is_answered_exactly_once(
    spark, deliver, request_deliveries, folder
):
    models = f"{folder}/models"
    write_table(make_artifacts_df(spark, make_linear_artifacts(1)), models)
    output = deliver(
        jobs.answer_requests, request_deliveries, make_films_df(spark), models
    )
    answers = jobs.read_responses(spark, output).select(
        "request_id", "status", rint(PREDICTED)
    )
    assert sorted(answers.collect()) == [
        (1, "accepted", 19),
        (2, "bad_json", None),
        (3, "accepted", 0),
    ]


def test_an_empty_inbox_gives_empty_tables(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    write_table(make_artifacts_df(spark, make_linear_artifacts(1)), f"{folder}/models")

    def caught_up(job, schema, *fixed):
        output = f"{folder}/{job.__name__}"
        job(
            read_stream(spark, f"{folder}/inbox", schema), *fixed, output
        ).awaitTermination()
        return output

    scoring = (
        jobs.answer_requests,
        schemas.SCORE_REQUESTS_SCHEMA,
        make_films_df(spark),
        f"{folder}/models",
    )
    for result in [
        read_output_table(
            spark, caught_up(jobs.maintain_films, schemas.EXTRACT_RECORDS_SCHEMA)
        ),
        read_output_table(
            spark, caught_up(jobs.queue_discovered_films, schemas.DISCOVER_HITS_SCHEMA)
        ),
        jobs.read_responses(spark, caught_up(*scoring)),
    ]:
        assert "film_id" in result.columns and result.collect() == []
