"""Full builds and incremental refreshes of the feature table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from reelcast.features.history import (
    ENTITY_KEY_COLUMNS,
    explode_entities,
    with_track_records,
)
from reelcast.features.history_index import HistoryIndex
from reelcast.features.static import (
    budget_edges,
    with_budget_category,
    with_static_features,
)
from reelcast.operators.bands import BAND_COLUMNS
from reelcast.operators.groups import join_null_safe
from reelcast.operators.integrity import DataError
from reelcast.operators.lineage import checkpoint, materialize_lookup_table
from reelcast.session import run_concurrently
from reelcast.sources.schemas import FILM_COLUMNS
from reelcast.sources.tables import (
    TOMBSTONE_COLUMN,
    read_table,
    upsert_table,
    write_table,
)

FULL_REBUILD_THRESHOLD = 0.05


def with_model_inputs(
    films: DataFrame,
    history: DataFrame | HistoryIndex | None = None,
    key: str = "film_id",
) -> DataFrame:
    """Add or replace all model features. Training and serving both use this function."""
    if isinstance(history, HistoryIndex):
        return history.with_track_records(with_static_features(films), key)
    return with_track_records(with_static_features(films), history, key)


def compute_feature_table(films: DataFrame) -> DataFrame:
    """Return the films with their original columns, model features and budget category."""
    steps = [require_release_dates, with_model_inputs, budget_edges]
    _, features, edges = run_concurrently(
        films.sparkSession, [partial(step, films) for step in steps]
    )
    return with_budget_category(features, edges).drop(*BAND_COLUMNS)


def require_release_dates(films: DataFrame) -> None:
    """Raise ``DataError`` if a film has no release date, since its history would be undefined."""
    invalid_row = films.filter(isnull("release_date")).select("film_id").first()
    if invalid_row:
        raise DataError(f"Film {invalid_row.film_id} has no valid release date.")


def run_feature_build(films: DataFrame, features_path: str) -> DataFrame:
    """Write the feature table from scratch and return it."""
    return write_table(compute_feature_table(films), features_path)


def run_feature_refresh(
    films: DataFrame, features_path: str, rebuild_share: float = FULL_REBUILD_THRESHOLD
) -> DataFrame:
    """Upsert stale rows so the stored feature table matches a full rebuild from ``films``.

    Changes are detected by diffing the two tables rather than from a change log, so the refresh is
    idempotent and resumable. A row is stale when its film changed, when an earlier result of one of
    its entities was added or removed, or when its budget now falls in another quartile. If more
    than ``rebuild_share`` of the table changed, most rows are affected, so it is fully rebuilt.
    """
    spark = films.sparkSession
    existing = read_table(spark, features_path)
    min_changed_count, max_film_count = _estimate_row_count_bounds(existing, films)
    if min_changed_count > rebuild_share * max_film_count:
        return run_feature_build(films, features_path)
    changes = checkpoint(_changed_films(existing, films))
    changed_count = changes.count()
    if not changed_count:
        return existing
    if changed_count > rebuild_share * films.count():
        return run_feature_build(films, features_path)
    require_release_dates(changes)

    stale_ids = checkpoint(
        changes.select("film_id")
        .union(_find_affected_film_ids(films, changes))
        .distinct()
    )
    stale_films = checkpoint(films.join(stale_ids, "film_id", "left_semi"))
    recomputed = with_model_inputs(stale_films, history=films).withColumn(
        "is_stale", lit(True)
    )
    unaffected = existing.join(stale_ids, "film_id", "left_anti").withColumnRenamed(
        "budget_category", "stored_category"
    )
    category_changed = ~col("budget_category").eqNullSafe(col("stored_category"))
    current = recomputed.unionByName(unaffected, allowMissingColumns=True)
    upserts = (
        with_budget_category(current, budget_edges(films))
        .filter(col("is_stale") | category_changed)
        .select(*existing.columns, lit(False).alias(TOMBSTONE_COLUMN))
    )
    tombstones = changes.filter(TOMBSTONE_COLUMN).select("film_id", TOMBSTONE_COLUMN)
    upsert_table(
        upserts.unionByName(tombstones, allowMissingColumns=True),
        features_path,
        ["film_id"],
    )
    return read_table(spark, features_path)


def _estimate_row_count_bounds(
    existing: DataFrame, films: DataFrame
) -> tuple[int, int]:
    """Return a lower bound on the row count of ``_changed_films`` and an upper bound for ``films``.

    Both are computed in a single pass that shuffles row hashes instead of full rows.
    """
    comparable_cols = [
        name
        for name in FILM_COLUMNS
        if existing.schema[name].dataType == films.schema[name].dataType
    ]
    row_hash = xxhash64(*comparable_cols)
    is_changed = ~col("old").eqNullSafe(col("new"))
    old_count, new_count = (
        count_if(is_changed & isnotnull(side)) for side in ("old", "new")
    )
    return (
        existing.select("film_id", row_hash.alias("old"))
        .join(films.select("film_id", row_hash.alias("new")), "film_id", "full")
        .agg(old_count + new_count, count("new"))
        .first()
    )


def _changed_films(existing: DataFrame, films: DataFrame) -> DataFrame:
    """Return the old and new rows of each changed film, with a tombstone flag for deletions."""
    row = struct(*FILM_COLUMNS)
    return (
        existing.select("film_id", row.alias("old"))
        .join(films.select("film_id", row.alias("new")), "film_id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            inline(array_compact(array("old", "new"))),
            isnull("new").alias(TOMBSTONE_COLUMN),
        )
    )


def _find_affected_film_ids(films: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the IDs of films that share an entity with a changed film released before them."""
    changed_entities = (
        explode_entities(changes)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(F.min("release_date").alias("changed_on"))
    )
    film_entities = join_null_safe(
        explode_entities(films),
        materialize_lookup_table(changed_entities),
        ENTITY_KEY_COLUMNS,
    )
    return film_entities.filter(col("release_date") > col("changed_on")).select(
        "film_id"
    )
