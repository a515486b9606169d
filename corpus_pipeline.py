"""Filter, deduplicate and tokenize raw documents into SentencePiece ids for training.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last filter rows and preserve the schema. See each operator's docstring for how
null, empty and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.bottom_k import BottomKConfig
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import read_table
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language import drop_unidentified, train_language_filters
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.pieces import PieceModel, encode_and_verify
from tillhouse.llm.queries import PIECE_VOCABULARY, vocabulary_path
from tillhouse.llm.tasks import stage_and_clean_shuffle


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no language learned from the labels."""
    return drop_unidentified(docs, train_language_filters(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by at least 80% 5-word shingle similarity."""
    return drop_near_duplicates(docs, BottomKConfig(shingle_words=5, min_percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document and verify that its piece ids decode to the original text."""
    return encode_and_verify(docs, PieceModel.load(vocabulary_path(PIECE_VOCABULARY)))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_and_clean_shuffle(apply_stage(spark, docs, sf_dir))
    return docs
