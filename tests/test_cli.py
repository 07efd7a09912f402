"""Tests for the command-line interface."""

import inspect
import json

import pytest

from reelcast.cli import TABLE_ARG_HELP, build_parser, main
from reelcast.sources.tables import read_table, write_table
from tests.made_up import (
    make_artifacts_df,
    film_to_raw_record,
    make_linear_artifacts,
    generate_films,
)


@pytest.mark.parametrize(
    "line",
    [
        "run a b --skip-merge",
        "land a b c",
        "load a b",
        "merge a b --only x y",
        "clean a b",
        "upsert a b",
        "import a b --id-column key",
        "quality a b",
        "describe a b",
        "features a b",
        "refresh a b",
        "train a b --only blockbuster",
        "compare a b --models ridge_current",
        "ablation a b",
        "stability a b",
        "score a b c --requests d",
        "evaluate a b",
        "validate a b c --features d",
        "dashboard a b c",
        "stream a b --keep films",
    ],
)
def test_parsed_arguments_match_job_signature(line):
    options = vars(build_parser().parse_args(line.split()))
    job = options.pop("job")
    positional = options.pop("positional")
    del options["master"], options["show"]
    session_args = [] if positional[0] in TABLE_ARG_HELP else ["spark"]
    inspect.signature(job).bind(
        *session_args, *[options.pop(name) for name in positional], **options
    )


def test_jobs_run_end_to_end_from_json_to_forecast(spark, tmp_path, folder, capsys):
    records = [film_to_raw_record(row) for row in generate_films(20)]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/movies_1.json").write_text(json.dumps(records))
    (tmp_path / "next.json").write_text(
        json.dumps(records[0] | {"title": "Coming Soon"})
    )
    write_table(make_artifacts_df(spark, make_linear_artifacts(1)), f"{folder}/models")

    def run_cli(command):
        return main(command.replace("./", f"{folder}/").split())

    assert run_cli("--show 0 load ./landing ./raw") == 0
    assert run_cli("--show 0 clean ./raw ./tables") == 0
    assert read_table(spark, f"{folder}/tables/films").count() == 20
    assert (
        run_cli("score ./tables/films ./models ./scored --record-files ./next.json")
        == 0
    )
    assert "Coming Soon" in capsys.readouterr().out

    assert run_cli("merge ./raw ./tables --only movies_absent.json") == 1
    assert "no record" in capsys.readouterr().err
