"""Bounded sampling of labelled texts for classifier training."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from reelcast.llm.runtime import text_or_empty

SAMPLE_ROWS = 30_000


def in_hash_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, mod 5, is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to their maximum label and text.
    """
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        typed_labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    labelled_texts = texts.join(broadcast(sampled_labels), "doc_id")
    return labelled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def collect_as_matrix(sample: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Collect numeric columns of a bounded sample to the driver, ordered by ``doc_id``."""
    table = sample.select("doc_id", *columns).toArrow().sort_by("doc_id")
    return np.column_stack([np.asarray(table[name], np.float64) for name in columns])
