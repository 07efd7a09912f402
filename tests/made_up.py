"""Synthetic test films and model artifacts. Revenue tracks budget; many rows are edge cases."""

import math
import random

from pyspark.sql import DataFrame, SparkSession

from reelcast.features.inputs import PRODUCTION_FEATURES, input_type
from reelcast.modeling.tasks import TASKS
from reelcast.operators.lineage import create_local_table
from tests.support import make_film, make_raw_record

GENRES = [
    "Drama",
    "Action; Drama",
    "Comedy",
    "Comedy; Comedy",
    "; Action",
    "drama",
    "",
    None,
]
LANGUAGES = ["en", "en", "en", "fr", "it's", None]
ARTIFACTS_SCHEMA = """
    run_id bigint, expected_kind string, artifact_version int, schema_version string, kind string,
    features array<string>, feature_dtypes array<string>, fitted_features array<string>,
    intercept double,
    terms array<struct<feature string, category string, fill double, weight double>>,
    target_transform string, prediction_cap_usd double, interval_half_width_usd double,
    interval_coverage double, calibrator_slope double, calibrator_intercept double,
    decision_threshold double, blockbuster_threshold_usd double
"""


def generate_films(count: int, seed: int = 1) -> list[dict]:
    """Generate films from 2010-2024 with tied release dates and skewed entity keys.

    For each role, one hot key accounts for about a third of the values.
    """
    rng = random.Random(seed)

    def sample_entity_id(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)

    def sample_id_list(max_id: int) -> str | None:
        ids = [str(sample_entity_id(max_id)) for _ in range(rng.randint(0, 4))]
        return "; ".join(ids + rng.choice([[], [], [""], ["nan"]])) or None

    def randomly_nullify(value, keep_probability: float = 0.8):
        return value if rng.random() < keep_probability else None

    films = []
    for i in range(count):
        budget = round(10 ** rng.uniform(6.5, 8.6), -5)
        revenue = float(round(budget * math.exp(rng.gauss(0.3, 0.5))))
        budget = randomly_nullify(budget)
        companies = sample_id_list(12)
        cast = sample_id_list(40)
        films.append(
            make_film(
                i + 1,
                f"{2010 + i % 15}-{rng.randint(1, 12):02d}-01",
                revenue,
                title=randomly_nullify(f"Film {i % (count - 3)}", 0.97),
                budget_usd=budget,
                profitable=budget and int(revenue > budget),
                runtime_minutes=randomly_nullify(float(rng.randint(80, 140))),
                original_language=rng.choice(LANGUAGES),
                popularity=randomly_nullify(rng.random()),
                vote_average=randomly_nullify(float(rng.randint(0, 9))),
                vote_count=rng.randint(0, 20),
                genres=rng.choice(GENRES),
                production_companies=companies,
                production_company_ids=companies,
                collection_id=randomly_nullify(sample_entity_id(25), 0.6),
                director=rng.choice(["1", "Ada Reel", "ada reel", "", None]),
                director_id=randomly_nullify(sample_entity_id(20)),
                cast_top10=cast,
                cast_ids_top10=cast,
            )
        )
    return films


def film_to_raw_record(film: dict, file_name: str = "movies_a.json") -> dict:
    """Convert a film row to a nested raw record."""

    def parse_entities(id_list: str | None) -> list[dict]:
        return [
            {"id": int(p), "name": p}
            for p in (id_list or "").split("; ")
            if p.isdigit()
        ]

    director = {"id": film["director_id"], "name": film["director"], "job": "Director"}
    return make_raw_record(
        film["film_id"],
        file_name,
        film["film_id"],
        title=film["title"],
        release_date=film["release_date"].isoformat(),
        budget=film["budget_usd"] or 0.0,
        revenue=film["worldwide_revenue_usd"],
        runtime=film["runtime_minutes"],
        original_language=film["original_language"],
        vote_average=film["vote_average"],
        genres=[{"id": 1, "name": name} for name in (film["genres"] or "").split("; ")],
        production_companies=parse_entities(film["production_company_ids"]),
        belongs_to_collection=film["collection_id"]
        and {"id": film["collection_id"], "name": "Saga"},
        credits={"cast": parse_entities(film["cast_ids_top10"]), "crew": [director]},
    )


def make_linear_artifacts(run_id: int, **overrides) -> list[dict]:
    """Build a run's three linear model artifacts, valid unless ``overrides`` replace fields."""
    defaults = {
        "run_id": run_id,
        "artifact_version": 2,
        "schema_version": "2.0",
        "features": PRODUCTION_FEATURES,
        "fitted_features": PRODUCTION_FEATURES,
        "feature_dtypes": [input_type(name) for name in PRODUCTION_FEATURES],
        "intercept": 1.0,
        "terms": [
            {"feature": "budget_usd", "fill": -6.0, "weight": 0.5},
            {
                "feature": "original_language",
                "category": "it's",
                "fill": 0.25,
                "weight": 2.0,
            },
        ],
        "target_transform": "log1p",
        "prediction_cap_usd": 1000.0,
        "interval_half_width_usd": 50.0,
        "interval_coverage": 0.9,
        "calibrator_slope": 4.0,
        "calibrator_intercept": -2.0,
        "decision_threshold": 0.5,
        "blockbuster_threshold_usd": 4e8,
    }
    return [
        defaults | {"kind": task.kind, "expected_kind": task.kind} | overrides
        for task in TASKS
    ]


def make_artifacts_df(spark: SparkSession, artifacts: list[dict]) -> DataFrame:
    return create_local_table(spark, artifacts, ARTIFACTS_SCHEMA)
