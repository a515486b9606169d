"""Queries that run each operator, with its production settings, on a directory's documents table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from tillhouse.errors import ConfigurationError
from tillhouse.llm.bottom_k import BottomKConfig
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import read_table, valid_text
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import identify_languages, train_language_filters
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.pieces import PieceModel, encode_and_verify
from tillhouse.llm.quality import co_train, extract_page_features, score_quality
from tillhouse.llm.sharding import assign_shards, build_duplicate_edges
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.token_counts import PrefixCounter, count_tokens
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (harmless) to 3, and flag toxic documents.

    The labels are binary, so the toxic examples are refined into three severity levels.
    """
    documents, labels = (
        read_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    return score_toxicity(
        documents, train_toxicity_model(documents, labels, refine_into=3)
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of high quality from content, page features and both."""
    pages = extract_page_features(read_table(spark, data_dir, "documents"))
    return score_quality(pages, co_train(pages, read_table(spark, data_dir, "labels")))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items.

    A document is contaminated if at least 5% of its words are covered.
    """
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on the two thirds that are not `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_filters(documents.where(~_is_held_out()))
    return identify_languages(documents, model, _is_held_out().alias("held_out"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens exactly and measure its longest prefix within 512 tokens."""
    counter = PrefixCounter.load(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), counter, limit=512)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the cleaned text's hash."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating identical texts."""
    documents = read_table(spark, data_dir, "documents")
    metadata_df = documents.select(
        "doc_id",
        (octet_length(valid_text()).cast("long") + 1).alias("size"),
        crc32(valid_text()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assigned = assign_shards(metadata_df, build_duplicate_edges(documents), shards=16)
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents that share at least 80% of their word bigrams."""
    config = BottomKConfig(shingle_words=2, min_percent=80)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), config).drop(
        "text_hash"
    )


def sentencepiece(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the same text."""
    model = PieceModel.load(vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    return encode_and_verify(read_table(spark, data_dir, "documents"), model)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy among those that differ only in whitespace."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
