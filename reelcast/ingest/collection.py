"""Write films from discovery pages to the landing zone and compare coverage across sort orders."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    date_format,
    explode,
    format_string,
    lit,
    map_from_arrays,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    zeroifnull,
)

from reelcast.config import SCHEMA_VERSION
from reelcast.functions.dates import to_utc_ntz
from reelcast.ingest.merge import get_latest_records
from reelcast.operators.groups import (
    join_null_safe,
    deduplicate_by_key,
    keep_latest_per_key,
)
from reelcast.operators.lineage import (
    checkpoint,
    create_local_table,
    materialize_lookup_table,
)
from reelcast.session import run_concurrently
from reelcast.sources.deliveries import (
    EXTRACT_KEY,
    SIDECAR_SCHEMA,
    TIMESTAMP_FORMAT,
    deliveries_path,
    list_deliveries,
    read_records,
    read_sidecars,
)
from reelcast.sources.text_formats import write_json
from reelcast.sources.versions import get_latest_version, new_version

logger = logging.getLogger(__name__)

# The discovery sort orders sampled by default, and all those that the source supports.
DEFAULT_SORT_ORDERS = ("popularity.desc", "popularity.asc", "vote_count.desc")
SUPPORTED_SORT_ORDERS = (*DEFAULT_SORT_ORDERS, "vote_count.asc")

# A theta sketch keeps 2**HLL_LG_CONFIG_K hashes: exact up to that many films, then about 0.8% error.
HLL_LG_CONFIG_K = 14


def is_supported_sort_order() -> Column:
    """Check whether the source supports a hit's sort order."""
    return col("sort_by").isin(*SUPPORTED_SORT_ORDERS)


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits by extract and film, for supported sort orders only. Accepts a stream."""
    valid_hits = hits.filter(col("film_id").isNotNull() & is_supported_sort_order())
    key_cols = [*EXTRACT_KEY, "film_id"]
    return deduplicate_by_key(valid_hits.select(*key_cols), key_cols)


def plan_extracts(hits: DataFrame) -> DataFrame:
    """Return one row per extract. Any unsupported sort order rejects its entire batch."""
    year_count = F.max("release_year").cast("long") - F.min("release_year") + 1
    extracts = hits.groupBy(*EXTRACT_KEY).agg(
        F.min("release_year").alias("start_year"),
        F.max("release_year").alias("end_year"),
        F.max("page_no").alias("pages_per_year"),
        (year_count * F.max("page_no")).alias("page_count"),
        count_distinct("film_id").alias("discovered_count"),
    )
    batch_statuses = hits.groupBy("batch_id").agg(
        when(bool_and(is_supported_sort_order()), "landed")
        .otherwise("refused")
        .alias("status")
    )
    return join_null_safe(extracts, batch_statuses, ["batch_id"])


def run_landing(hits: DataFrame, details: DataFrame, landing_dir: str) -> DataFrame:
    """Write new accepted extracts to the landing zone and report on all extracts in ``hits``.

    A run publishes one delivery containing the records and sidecar of each new extract, plus the
    merged records of each affected batch. An extract counts as landed only once its sidecar is
    published, so reruns are idempotent.
    """
    spark = hits.sparkSession
    planned_extracts = checkpoint(plan_extracts(hits))
    sidecars = read_sidecars(spark, list_deliveries(spark, landing_dir))
    new_extracts = materialize_lookup_table(
        planned_extracts.filter("status = 'landed'").join(
            sidecars, EXTRACT_KEY, "left_anti"
        )
    )
    if not new_extracts.isEmpty():
        _write_delivery(new_extracts, hits, details, landing_dir)
        sidecars = read_sidecars(spark, list_deliveries(spark, landing_dir))

    _append_to_index(sidecars, f"{landing_dir}/run_index")
    return planned_extracts.join(
        sidecars.select(*EXTRACT_KEY, "movie_count"), EXTRACT_KEY, "left"
    ).select(
        *EXTRACT_KEY,
        "status",
        "start_year",
        "end_year",
        "pages_per_year",
        "page_count",
        "discovered_count",
        zeroifnull("movie_count").alias("movie_count"),
    )


def _write_delivery(
    new_extracts: DataFrame, hits: DataFrame, details: DataFrame, landing_dir: str
) -> None:
    spark = hits.sparkSession
    new_hits = deduplicate_hits(hits).join(new_extracts, EXTRACT_KEY, "left_semi")
    latest_details = get_latest_records(details)
    enriched = _with_merge_source(new_hits).join(latest_details, "id")
    # The extract key includes the batch ID, so one shuffle clusters the records for both writes.
    rebalanced = checkpoint(enriched.hint("rebalance", *EXTRACT_KEY))
    records = rebalanced.drop("merged_from")
    previous_deliveries = list_deliveries(spark, landing_dir)

    with new_version(spark, deliveries_path(landing_dir)) as delivery_dir:
        records.write.partitionBy(EXTRACT_KEY).parquet(f"{delivery_dir}/records")
        sidecars = _build_sidecars(
            new_extracts,
            read_records(spark, [delivery_dir], records.schema),
            delivery_dir,
        )

        merged = rebalanced.filter("sort_by = merged_from").select(
            *latest_details.columns, *EXTRACT_KEY
        )
        if previous_deliveries:
            partial_batches = read_sidecars(spark, previous_deliveries).join(
                new_extracts, "batch_id", "left_semi"
            )
            landed_records = read_records(
                spark, [*previous_deliveries, delivery_dir], records.schema
            )
            merged = _merge_partial_batches(merged, landed_records, partial_batches)
        write_tasks = [
            partial(sidecars.write.json, f"{delivery_dir}/sidecars"),
            partial(
                merged.write.partitionBy("batch_id").parquet, f"{delivery_dir}/merged"
            ),
        ]
        run_concurrently(spark, write_tasks)


def _with_merge_source(hits: DataFrame) -> DataFrame:
    """Return each extract's film ``id`` with ``merged_from``, the sort order kept in its batch.

    Merging only the keys avoids shuffling full records. A film has at most one key per sort order.
    """
    sort_orders = collect_list("sort_by").alias("orderings")
    films = keep_latest_per_key(hits, ["batch_id", "film_id"], ["sort_by"], sort_orders)
    return films.withColumnsRenamed({"film_id": "id", "sort_by": "merged_from"}).select(
        "id", "batch_id", explode("orderings").alias("sort_by"), "merged_from"
    )


def _merge_partial_batches(
    merged: DataFrame, landed_records: DataFrame, partial_batches: DataFrame
) -> DataFrame:
    """Recompute the merge for batches that span multiple deliveries, using all their records."""
    batch_ids = materialize_lookup_table(partial_batches.select("batch_id"))
    batch_records = landed_records.join(batch_ids, "batch_id", "left_semi")
    remerged = keep_latest_per_key(batch_records, ["batch_id", "id"], ["sort_by"]).hint(
        "rebalance", "batch_id"
    )
    return remerged.unionByName(merged.join(batch_ids, "batch_id", "left_anti"))


def _build_sidecars(
    extracts: DataFrame, landed_records: DataFrame, delivery_dir: str
) -> DataFrame:
    counts = landed_records.groupBy(*EXTRACT_KEY).agg(count("*").alias("movie_count"))
    metadata_cols = {
        "movie_count": zeroifnull("movie_count"),
        "collected_at_utc": date_format(
            to_utc_ntz(current_timestamp()), TIMESTAMP_FORMAT
        ),
        "schema_version": lit(SCHEMA_VERSION),
        "location": format_string(
            "%s/records/batch_id=%d/sort_by=%s", lit(delivery_dir), *EXTRACT_KEY
        ),
    }
    extracts_with_counts = extracts.join(
        materialize_lookup_table(counts), EXTRACT_KEY, "left"
    )
    return extracts_with_counts.drop("status", "discovered_count").withColumns(
        metadata_cols
    )


def _append_to_index(sidecars: DataFrame, index_path: str) -> None:
    index = _read_index(sidecars.sparkSession, index_path)
    new_entries = sidecars.join(index, EXTRACT_KEY, "left_anti")
    if not new_entries.isEmpty():
        write_json(index.unionByName(new_entries), index_path)


def _read_index(spark: SparkSession, index_path: str) -> DataFrame:
    version = get_latest_version(spark, index_path)
    if version:
        try:
            return checkpoint(
                spark.read.schema(SIDECAR_SCHEMA).json(version, mode="FAILFAST")
            )
        except (PySparkException, Py4JJavaError):
            logger.warning(
                "The run index %s is unreadable; starting a new one.", version
            )
    return create_local_table(spark, [], SIDECAR_SCHEMA)


def compute_sort_order_overlap(hits: DataFrame) -> DataFrame:
    """Per year and sort order, count hits, distinct films and films exclusive to that order."""
    group_cols = ["release_year", "sort_by"]
    hits_per_film = (
        hits.filter(col("film_id").isNotNull()).groupBy(*group_cols, "film_id").count()
    )
    group_counts = hits_per_film.groupBy(*group_cols).agg(
        F.sum("count").alias("hit_count"), count("*").alias("film_count")
    )
    films = hits_per_film.groupBy("release_year", "film_id").agg(
        F.min("sort_by").alias("sort_by"), (count("*") == 1).alias("is_exclusive")
    )
    exclusive_counts = films.groupBy(*group_cols).agg(
        count_if("is_exclusive").alias("exclusive_count")
    )
    year_counts = films.groupBy("release_year").agg(count("*").alias("year_film_count"))
    sort_order_counts = group_counts.join(exclusive_counts, group_cols, "left").fillna(
        {"exclusive_count": 0}
    )
    return join_null_safe(sort_order_counts, year_counts, ["release_year"])


def estimate_distinct_films(hits: DataFrame) -> DataFrame:
    """Estimate distinct films per sort order, per year and overall in one theta sketch pass."""
    scopes = {
        "ordering": col("sort_by"),
        "year": col("release_year").cast("string"),
        "all": lit("all"),
    }
    scope_map = map_from_arrays(lit(list(scopes)), array(*scopes.values()))
    film_estimate = theta_sketch_estimate(theta_sketch_agg("film_id", HLL_LG_CONFIG_K))
    return (
        hits.filter(col("film_id").isNotNull())
        .select("film_id", explode(scope_map).alias("scope", "scope_value"))
        .groupBy("scope", "scope_value")
        .agg(
            count("*").alias("hit_count"),
            F.round(film_estimate).cast("long").alias("film_estimate"),
        )
    )
