"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count segment signatures across the corpus and select the cheapest probes for each set. Most sets
   have no candidates and drop out. Identical sets are deduplicated to their smallest ``doc_id``.
2. Sets made largely of common passages get a second pass of their own with one-deletion signatures.
3. Sets that probe the same posting list share a bucket (``home``), keyed by the most representative
   set in that list. Each probing set is compared with every candidate in its bucket, so candidate
   pairs are never materialised and a text is shuffled once per bucket, not per shared signature.
4. Split each bucket into tiles of bounded size and verify the candidates on the original texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from reelcast.llm.arrays import to_binary
from reelcast.llm.blocks import CheckpointedBlocks
from reelcast.llm.components import find_local_components, find_connected_components
from reelcast.llm.pigeonhole import (
    CROWDED_BUCKET_THRESHOLD,
    DeletionProbing,
    PlainProbing,
)
from reelcast.llm.runtime import checkpoint_and_free_shuffles, text_or_empty
from reelcast.llm.shingles import ShingleSets
from reelcast.operators.groups import join_null_safe

# Approximate upper bounds on the size of one side of a tile.
TILE_SHINGLES = 1 << 18
TILE_SETS = 1024

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, indexed array<long>, probes array<long>, "
    "complete boolean, company double, text string"
)
_LINKS_SCHEMA = "home long, first_id long, second_id long, similarity double"

_ProbingStrategy = type[PlainProbing | DeletionProbing]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when their sets of ``width``-word shingles reach the Jaccard ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "The width must be at least 1 and the threshold within (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id) for each row.

    A null, empty or blank ``text`` matches nothing. Rows that share an id are treated as one
    document and get the same component. Rows with a null id get a null component and match nothing.

    Pairs already known to be connected are skipped, so a very large group of near duplicates costs
    about one comparison per document.
    """
    members, sets = _deduplicate_shingle_sets(documents, similarity)
    links = _find_spanning_links(
        _build_candidate_buckets(sets, similarity), sets, similarity
    )
    duplicate_links = members.select("doc_id", "set_id")
    roots = find_connected_components(
        links.union(duplicate_links), "first_id", "second_id"
    )
    with_roots = members.join(roots, col("doc_id") == col("node"), "left")
    return with_roots.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links (similar pairs) between distinct shingle sets, and each set's members.

    Links have ``first_id`` < ``second_id`` and their ``similarity``. Members have one row per input
    row: ``doc_id``, ``n_shingles``, the ``set_id`` that links refer to, and ``n_links``, the number
    of other rows it matches, including exact duplicates. Blank texts and null or repeated ids are
    handled as in ``find_near_duplicate_groups``.
    """
    members, sets = _deduplicate_shingle_sets(documents, similarity)
    verified = _verify(
        _build_candidate_buckets(sets, similarity), sets, similarity, spanning=False
    )
    id_cols = ("first_id", "second_id")
    links = checkpoint_and_free_shuffles(
        verified.groupBy(*id_cols).agg(F.max("similarity").alias("similarity"))
    )

    member_counts = members.dropna(subset="set_id").groupBy("set_id").count()
    symmetric_links = (
        links.select(*id_cols)
        .union(links.select(*id_cols[::-1]))
        .toDF("other", "set_id")
    )
    neighbour_counts = join_null_safe(
        symmetric_links, member_counts, ["set_id"]
    ).select("other", "count")
    link_counts = member_counts.withColumn("count", col("count") - 1).union(
        neighbour_counts
    )
    degrees = link_counts.groupBy("set_id").agg(F.sum("count").alias("n_links"))
    return links, join_null_safe(members, degrees, ["set_id"], "left").fillna(
        {"n_links": 0}
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are one document, represented by its smallest non-blank text if it has
    one. A blank document forms its own group, and all rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(documents, similarity)
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    packed_rows = documents.select("doc_id", text_or_empty("text"), struct("*"))
    rows_with_id = packed_rows.toDF("doc_id", "text", "row").dropna(subset="doc_id")
    blanks_last = struct(~col("text").rlike(r"\S"), "text")
    unique_by_id = rows_with_id.groupBy("doc_id").agg(
        min_by("row", blanks_last).alias("row")
    )
    deduplicated = unique_by_id.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))


def _deduplicate_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id``, and the distinct candidate sets with their plain signatures."""
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    signatures = _compute_signatures(texts, PlainProbing, similarity)
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_set = signatures.filter(is_linkable).groupBy("fingerprint")
    set_id = F.min("doc_id").alias("set_id")
    members = join_null_safe(
        signatures, by_set.agg(set_id), ["fingerprint"], "left"
    ).select("doc_id", "n_shingles", when(is_linkable, col("set_id")).alias("set_id"))
    # Identical sets have identical signatures, and any of their texts can be used for verification.
    set_cols = ("n_shingles", "indexed", "probes", "complete", "company", "text")
    candidates = signatures.filter(is_linkable & col("text").isNotNull()).groupBy(
        "fingerprint"
    )
    sets = candidates.agg(set_id, *[any_value(name).alias(name) for name in set_cols])
    return checkpoint_and_free_shuffles(members), checkpoint_and_free_shuffles(
        sets.drop("fingerprint")
    )


def _compute_signatures(
    texts: DataFrame, probing: _ProbingStrategy, similarity: SimilarityConfig
) -> DataFrame:
    blocks = CheckpointedBlocks(texts)
    key_counts = blocks.tally(partial(_keys, probing, similarity))
    return checkpoint_and_free_shuffles(
        blocks.revisit(
            [key_counts],
            partial(_allocate_signatures, probing, similarity),
            _SIGNATURES_SCHEMA,
        )
    )


def _keys(
    probing: _ProbingStrategy, similarity: SimilarityConfig, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return probing(
        ShingleSets.hashed(block["text"], similarity.width), similarity.ratio
    ).keys()


def _allocate_signatures(
    probing: _ProbingStrategy,
    similarity: SimilarityConfig,
    block: pa.RecordBatch,
    counts: list[np.ndarray],
) -> pa.Table:
    sets = ShingleSets.hashed(block["text"], similarity.width)
    strategy = probing(sets, similarity.ratio)
    allocation = strategy.allocate(
        counts[0][np.unique(strategy.keys()[0], return_inverse=True)[1]]
    )
    is_candidate = (
        np.asarray(allocation.indexed.value_lengths()) > 0
    ) | ~allocation.complete
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sets.sizes,
            "fingerprint": to_binary(
                sets.fingerprints().ravel(), 2 * np.arange(len(block) + 1)
            ),
            "indexed": allocation.indexed,
            "probes": allocation.probes,
            "complete": allocation.complete,
            "company": allocation.company,
            "text": pc.if_else(is_candidate, block["text"], None),
        }
    )


def _build_candidate_buckets(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per bucket (``home``) and set.

    ``asks`` flags the probe side of the bucket and ``found`` the index side. A set can be on both.
    """
    incomplete = sets.filter(~col("complete")).select(
        col("set_id").alias("doc_id"), "text"
    )
    deletion_signatures = _compute_signatures(
        incomplete, DeletionProbing, similarity
    ).withColumnRenamed("doc_id", "set_id")
    signatures = sets.unionByName(deletion_signatures.drop("fingerprint"))
    set_cols = ("set_id", "n_shingles")
    index = signatures.select(
        *set_cols, "company", explode("indexed").alias("signature")
    )

    buckets = _assign_probe_buckets(signatures, index)
    probe_side = checkpoint_and_free_shuffles(
        join_null_safe(signatures.select(*set_cols, "probes"), buckets, ["set_id"])
    )
    bucket_probes = probe_side.select(
        "home", explode("probes").alias("signature")
    ).distinct()
    index_side = join_null_safe(index, bucket_probes, ["signature"])
    bucket_members = probe_side.select(
        "home", *set_cols, lit(True).alias("asks")
    ).union(index_side.select("home", *set_cols, lit(False)))
    side_flags = [bool_or("asks").alias("asks"), bool_or(~col("asks")).alias("found")]
    set_size = F.max("n_shingles").alias("n_shingles")
    return checkpoint_and_free_shuffles(
        bucket_members.groupBy("home", "set_id")
        .agg(set_size, *side_flags)
        .withColumn("part", lit(0))
    )


def _assign_probe_buckets(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """Assign each probing set a bucket key (``home``).

    The key is the most representative set across its posting lists in the largest size class it
    probes. Lists in which it is only indexed also count: its probes are its rarest signatures, so
    using them alone would scatter a large group over many buckets that each fetch the whole group.
    """
    posting_stats = index.groupBy("signature").agg(
        floor(log(float(CROWDED_BUCKET_THRESHOLD + 1), count("*"))).alias("magnitude"),
        F.max(struct("company", "set_id")).alias("leader"),
    )
    signature_lists = posexplode(array(array_except("indexed", "probes"), "probes"))
    set_signatures = (
        signatures.filter(size("probes") > 0)
        .select("set_id", signature_lists.alias("probed", "signatures"))
        .select("set_id", "probed", explode("signatures").alias("signature"))
    )
    return (
        join_null_safe(set_signatures, posting_stats, ["signature"])
        .groupBy("set_id", "magnitude")
        .agg(F.max("probed").alias("probed"), F.max("leader").alias("leader"))
        .filter(col("probed") == 1)
        .groupBy("set_id")
        .agg(max_by("leader.set_id", "magnitude").alias("home"))
    )


def _find_spanning_links(
    work: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that yield the same connected components as the full set of links.

    A bucket that needs several tiles is first compared with its representative alone. The matching
    sets form a connected core, so comparisons within that core can be skipped.
    """
    large_buckets = (
        _compute_tile_grids(work)
        .filter(col("rows") * col("columns") > 1)
        .select("home")
    )
    if large_buckets.isEmpty():
        return _verify(work, sets, similarity, spanning=True).select(
            "first_id", "second_id"
        )

    star_flags = {"asks": col("set_id") == col("home"), "found": lit(True)}
    star_links = checkpoint_and_free_shuffles(
        _verify(
            join_null_safe(work, large_buckets, ["home"]).withColumns(star_flags),
            sets,
            similarity,
            spanning=False,
        )
    )
    neighbour_id = coalesce(nullif("first_id", "home"), "second_id").alias("set_id")
    core = star_links.select(
        "home", neighbour_id, lit(True).alias("in_core")
    ).distinct()
    with_core_flag = join_null_safe(work, core, ["home", "set_id"], "left")
    is_non_core = col("in_core").isNull()
    non_core_part = struct(lit(0), col("asks") & is_non_core, "found")
    core_part = struct(lit(1), col("asks") & ~is_non_core, col("found") & is_non_core)
    part_schema = "struct<part: int, asks: boolean, found: boolean>"
    parts = inline(array(non_core_part.cast(part_schema), core_part.cast(part_schema)))
    remaining = checkpoint_and_free_shuffles(
        with_core_flag.select("home", "set_id", "n_shingles", parts).filter(
            "asks OR found"
        )
    )
    links = star_links.union(_verify(remaining, sets, similarity, spanning=True))
    return links.select("first_id", "second_id")


def _compute_tile_grids(work: DataFrame) -> DataFrame:
    """Return the number of tile ``rows`` and ``columns`` needed for each part of each bucket."""
    load = greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_SETS))

    def count_splits(side_col: str) -> Column:
        return ceil(F.sum(when(col(side_col), least(load, lit(1.0)))))

    grid_dims = [
        count_splits("asks").alias("rows"),
        count_splits("found").alias("columns"),
    ]
    return work.groupBy("home", "part").agg(*grid_dims).dropna()


def _verify(
    work: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Compare every probe-side set with every index-side set within each part of each bucket."""
    row, column = (
        pmod(xxhash64("set_id"), col(count_col)) for count_col in ("rows", "columns")
    )

    def list_tiles(
        side_col: str, count_col: str, make_tile: Callable[[Column], Column]
    ) -> Column:
        tiles = transform(sequence(lit(0), col(count_col) - 1), make_tile)
        return when(col(side_col), tiles).otherwise(array())

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity, spanning)

    assigned_tiles = array_union(
        list_tiles("asks", "columns", lambda column_idx: array(row, column_idx)),
        list_tiles("found", "rows", lambda row_idx: array(row_idx, column)),
    )
    candidates = join_null_safe(work, _compute_tile_grids(work), ["home", "part"]).join(
        sets["set_id", "text"], "set_id"
    )
    tiles = candidates.withColumn("tile", explode(assigned_tiles)).select(
        "home",
        "part",
        "tile",
        "set_id",
        "text",
        (col("asks") & (row == col("tile")[0])).alias("asks"),
        (col("found") & (column == col("tile")[1])).alias("found"),
    )
    return tiles.groupBy("home", "part", "tile").applyInArrow(compare, _LINKS_SCHEMA)


def _compare_tile(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Return a tile's links or, if ``spanning``, at most one pair per set with equal connectivity."""
    ids = np.asarray(tile["set_id"])
    ratio = similarity.ratio
    sets = ShingleSets.numbered(tile["text"].combine_chunks(), similarity.width)
    left = np.flatnonzero(tile["asks"])
    right = np.flatnonzero(tile["found"])
    intersection_sizes = sets.overlaps(left, right)
    union_sizes = sets.sizes[left, None] + sets.sizes[right] - intersection_sizes
    is_match = ratio.denominator * intersection_sizes >= ratio.numerator * union_sizes
    rows, columns = np.nonzero(is_match & (ids[left, None] != ids[right]))

    first, second = left[rows], right[columns]
    if spanning:
        roots = find_local_components(first, second, len(ids))
        first = np.flatnonzero(roots != np.arange(len(ids)))
        second = roots[first]
        scores = pa.nulls(len(first), pa.float64())
    else:
        scores = intersection_sizes[rows, columns] / union_sizes[rows, columns]
    return pa.table(
        {
            "home": tile["home"].take(first),
            "first_id": np.minimum(ids[first], ids[second]),
            "second_id": np.maximum(ids[first], ids[second]),
            "similarity": scores,
        }
    )
