"""Queries that run the text operators with production settings on tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from reelcast.llm import identifiers, quality, tokenization
from reelcast.llm.boosting import TreeEnsemble
from reelcast.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_mask_texts,
)
from reelcast.llm.html_text import extract_text
from reelcast.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from reelcast.llm.labels import in_hash_fold
from reelcast.llm.language_model import score_texts
from reelcast.llm.packing import pack_documents
from reelcast.llm.personal_data import find_personal_data
from reelcast.llm.search import quantize, find_top_inner_products
from reelcast.llm.tokenization import Tokenizer, TrieTokenizer
from reelcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from reelcast.sources.tables import load

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, holding out 20%."""
    labels = load(spark, data_dir, "labels").filter(~in_hash_fold(0))
    return fit_toxicity_model(load(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Fit the quality model on the labels in ``data_dir``, holding out 20%."""
    labels = load(spark, data_dir, "labels").filter(~in_hash_fold(0))
    return quality.fit_quality_model(load(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    scored_df = score_toxicity(
        load(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        in_hash_fold(0).alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = TrieTokenizer.from_file(resolve_tokenizer_path())
    return tokenization.encode_and_decode(
        load(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        tokenization.token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches for every 50th embedding, excluding self-matches.

    Embeddings are quantized to steps of 1/256 and compared by inner product.
    """
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 80% of the corpus."""
    scored_df = score_texts(load(spark, data_dir, "documents"), trains=~in_hash_fold(1))
    metric_cols = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored_df.select(
        "doc_id", (~col("trained_on")).alias("held_out"), *metric_cols
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's title and visible text."""
    return extract_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the pattern-matched kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ],
        sha2(serialize_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    documents = load(spark, data_dir, "documents")
    scored_df = quality.score_quality(documents, train_quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return pack_with_checksums(load(spark, data_dir, "documents")).drop("token_ids")


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, with a checksum of each piece's token ids."""
    pieces = pack_documents(
        documents, Tokenizer.from_file(resolve_tokenizer_path()), END_OF_DOCUMENT_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    placement_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_cols, "token_ids"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard >= 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(4, 0.85)
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and training text parsed back from the output."""
    template = ChatTemplate()
    formatted = col("formatted")
    parsed_df = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(formatted),
            "trained": array_join(
                extract_loss_mask_texts(formatted, col("loss_mask"), template), ""
            ),
        }
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "round_trips",
    )
