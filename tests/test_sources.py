"""Versioned table storage, CSV I/O and JSON ingestion."""

import json
from datetime import date
from pathlib import Path

import pytest

from reelcast.ingest.loading import run_json_load
from reelcast.sources import extracts, tables
from reelcast.sources.external import import_films_csv
from reelcast.sources.extracts import open_raw_folder
from reelcast.sources.schemas import FILMS_SCHEMA
from reelcast.sources.tables import read_table, upsert_table, write_table
from reelcast.sources.text_formats import read_csv, write_csv
from reelcast.sources.versions import list_versions, new_version
from tests.support import (
    index_by_key,
    read_csv_rows,
    make_film,
    make_films_df,
    make_df,
    read_output_text,
)


def make_changes_df(spark, *rows):
    return make_df(spark, "id int, note string, is_removed boolean", rows)


def test_table_can_be_overwritten_while_reading_from_it(spark, folder):
    original_df = write_table(spark.range(3), folder)
    write_table(read_table(spark, folder).filter("id > 0"), folder)
    assert (original_df.count(), read_table(spark, folder).count()) == (3, 2)


def test_interrupted_write_preserves_previous_version_and_retry_succeeds(spark, folder):
    write_table(spark.range(3), folder)
    with pytest.raises(KeyboardInterrupt), new_version(
        spark, folder
    ) as uncommitted_dir:
        Path(uncommitted_dir).mkdir()
        Path(uncommitted_dir, "part-0.parquet").write_text(
            "a made-up, half-written file"
        )
        raise KeyboardInterrupt
    assert read_table(spark, folder).count() == 3
    write_table(spark.range(5), folder)
    assert read_table(spark, folder).count() == 5


@pytest.mark.parametrize(
    "share, versions", [(0.99, 1), (0.1, 2)], ids=["pending", "compacted"]
)
def test_upsert_applies_inserts_updates_and_deletes(
    spark, folder, monkeypatch, share, versions
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)
    monkeypatch.setattr(tables, "COMPACTION_SHARE", share)
    upsert_table(
        make_changes_df(spark, (1, "a", False), (2, "b", False), (3, "c", False)),
        folder,
        ["id"],
    )
    replayed_df = make_changes_df(
        spark, (1, None, False), (2, "b", True), (4, "d", False), (9, "x", True)
    )
    upsert_table(replayed_df, folder, ["id"])
    upsert_table(replayed_df, folder, ["id"])
    upsert_table(make_changes_df(spark, (4, "e", False)), folder, ["id"])
    assert sorted(read_table(spark, folder).collect()) == [
        (1, None),
        (3, "c"),
        (4, "e"),
    ]
    assert len(list_versions(spark, folder)) == versions


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, folder):
    titles = [
        *["a,b", '"quoted"', '"', "back\\slash\\", '\\"', "#1", "  edges  ", " ", "\t"],
        *[
            "two\nlines",
            "windows\r\nlines",
            "return\r",
            "\n",
            "NA",
            "nan",
            "null",
            "🎬 Ünï ",
        ],
        *["﻿mark", "nul\x00byte", "long " * 50_000, None],
    ]
    films = [
        make_film(n, title=title, revenue=0.1 + 0.2) for n, title in enumerate(titles)
    ]
    films.append(
        make_film(-1, "0001-01-01", 1e-7, collection_id=2**63 - 1, genres="a; ; nan")
    )
    write_csv(make_films_df(spark, *films, make_film(-2, title="")), folder)
    expected_df = make_films_df(spark, *films, make_film(-2))
    assert index_by_key(
        read_csv(spark, folder, FILMS_SCHEMA), "film_id"
    ) == index_by_key(expected_df, "film_id")


def test_csv_reports_have_a_header_and_fixed_decimals(spark, folder):
    df = make_df(spark, "id int, share double", [(1, 2e7 / 3), (2, None)]).coalesce(1)
    write_csv(df, folder, decimals=4)
    assert read_output_text(folder) == "id,share\n1,6666666.6667\n2,\n"
    write_csv(df.filter("id > 2"), folder)
    assert read_output_text(folder) == "id,share\n"


@pytest.fixture
def landing(tmp_path):
    # The malformed files are synthetic test data.
    records = [
        {"id": 1, "budget": "1200.5", "revenue": "NaN", "runtime": -3},
        {"budget": "1,500"},
    ]
    files = {
        "movies_1.json": json.dumps(records, indent=2),
        "collection_metadata_1.json": '{"sort_by": "popularity.asc", "start_year": 2010}',
        "movies_2 é.json": '[{"id": 2, "unknown": {"a": [false, -1.5e3, "]\\u00e9"]}}]',
        "movies_empty.json": "[]",
        "movies_cut.json": '[{"id": 3}, {"id": 4',
        "movies_junk.json": '[{"id": 3}] and more',
        "movies_error.json": '{"status": 503}',
        "movies_mixed.json": '[{"id": 5}, 6]',
        "movies_zero.json": "",
        "movies_merged.json": '[{"id": 7}]',
        "movies_3.json.tmp": '[{"id": 8}]',
        "Movies_4.json": '[{"id": 9}]',
    }
    (tmp_path / "landing").mkdir()
    for name, text in files.items():
        (tmp_path / "landing" / name).write_text(text)
    return str(tmp_path / "landing")


@pytest.mark.parametrize(
    "parsed_bytes", [2**20, 4], ids=["whole files", "streamed in parts"]
)
def test_json_load_captures_record_numbers_sidecars_and_unreadable_files(
    spark, landing, folder, monkeypatch, parsed_bytes
):
    monkeypatch.setattr(extracts, "MAX_PARSED_BYTES", parsed_bytes)
    records_df = run_json_load(spark, landing, f"{folder}/raw")
    actual_df = records_df.select(
        "source_file", "record_no", "id", "budget", "revenue", "runtime"
    )
    assert sorted(actual_df.collect()) == [
        ("movies_1.json", 0, 1, 1200.5, None, -3),
        ("movies_1.json", 1, None, None, None, None),
        ("movies_2 é.json", 0, 2, None, None, None),
    ]
    unreadable_files = {
        row["source_file"] for row in read_csv_rows(f"{folder}/raw/unreadable_files")
    }
    assert unreadable_files == {
        f"movies_{n}.json" for n in ("cut", "junk", "error", "mixed", "zero")
    }
    files_by_name = index_by_key(
        open_raw_folder(spark, f"{folder}/raw").files, "file_name"
    )
    assert files_by_name["movies_1.json"].sort_by == "popularity.asc"
    assert files_by_name["movies_empty.json"].sort_by is None


def test_explicit_file_list_excludes_other_extracts(spark, landing, folder):
    records_df = run_json_load(spark, [f"{landing}/movies_2 é.json"], f"{folder}/raw")
    assert [row.id for row in records_df.collect()] == [2]


def test_explicit_file_list_loads_sidecar_metadata(spark, landing, folder):
    run_json_load(spark, [f"{landing}/movies_1.json"], f"{folder}/raw")
    files_df = open_raw_folder(spark, f"{folder}/raw").files
    assert files_df.select("file_name", "sort_by").collect() == [
        ("movies_1.json", "popularity.asc")
    ]


def test_csv_import_maps_columns_by_file_header_and_coerces_types(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "48"})
    files = {
        "a.csv": "\ufeffkey,extra,title,release_date,collection_id,budget_usd,vote_count\r\n"
        '7,x,"A ""B"", C", 2020-02-29T10:00 ,10.0,NaN,many\r\n\r\n'
        '9007199254740993.0,,"a\r\n\nb\\",2021-02-29,1.50E+2, -1.5e1 ,"1,500"\r\n',
        "b.csv": 'title,,key\n NA \n"",,10.0000000000000000000000001\nx,,9223372036854775808\n',
        "c.csv": "title,key\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    rows = (
        import_films_csv(spark, str(tmp_path), id_column="key")
        .orderBy("title")
        .collect()
    )
    assert [
        {k: v for k, v in row.asDict().items() if v is not None} for row in rows
    ] == [
        {},
        {"title": " NA "},
        {
            "film_id": 7,
            "title": 'A "B", C',
            "release_date": date(2020, 2, 29),
            "collection_id": 10,
        },
        {
            "film_id": 2**53 + 1,
            "title": "a\r\n\nb\\",
            "collection_id": 150,
            "budget_usd": -15,
        },
        {"title": "x"},
    ]
