"""Convert raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage reads the output of the previous one. The quality and toxicity models are trained on the
labelled documents in the data directory, so their predictions do not depend on which rows earlier
stages removed. Every stage except the last preserves its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from reelcast.llm.jaccard import drop_near_duplicates
from reelcast.llm.personal_data import redact_personal_data
from reelcast.llm.quality import score_quality
from reelcast.llm.queries import (
    pack_with_checksums,
    train_quality_model,
    train_toxicity_model,
)
from reelcast.llm.toxicity import score_toxicity
from reelcast.session import new_work_dir
from reelcast.sources.tables import load, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate documents get the same result.
    """
    scored = score_quality(
        _select_text_and_row_struct(docs), train_quality_model(spark, sf_dir)
    )
    return scored.filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5.

    Null text is scored as an empty string. Duplicate documents get the same result.
    """
    scored = score_toxicity(
        _select_text_and_row_struct(docs), train_toxicity_model(spark, sf_dir)
    )
    return scored.filter(~col("is_toxic")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    Rows that share an id are treated as one document. Documents with no words and rows with a null
    id are retained.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted = redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return redacted if "n_chars" in docs.columns else redacted.drop("n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text yields only the EOS token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each output to the shared work directory."""
    docs = load(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def _select_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so added columns cannot overwrite the input."""
    return docs.select("text", struct("*").alias("row"))
