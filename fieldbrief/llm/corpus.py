"""Text corpus tables, and job settings read from the environment and the Spark configuration."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.llm.tokenization import load_tokenizer
from fieldbrief.llm.transducer import BytePairTokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.fieldbrief.surrogate.secret"

# This key is public, so it is only suitable for development and testing.
_DEFAULT_SURROGATE_KEY = "fieldbrief"


def _table(name: str) -> property:
    return property(
        lambda corpus: corpus.spark.read.parquet(f"{corpus.folder}/{name}.parquet")
    )


class Corpus:
    """Exposes the Parquet tables in a folder as DataFrame properties."""

    documents = _table("documents")
    labels = _table("labels")
    benchmark = _table("benchmark")
    pages = _table("pages")
    embeddings = _table("embeddings")
    conversations = _table("conversations")

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")

    @property
    def ratings(self) -> DataFrame:
        """Return ``(doc_id, grade)``, scoring one point for quality and one for being non-toxic.

        The grade is null if either label is null.
        """
        grade = F.col("quality") + 1 - F.col("toxic")
        return self.labels.select("doc_id", grade.alias("grade"))


def get_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of ``file_name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{file_name}"


def load_default_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> BytePairTokenizer:
    """Load the word-level tokenizer from the path given by :func:`get_tokenizer_path`."""
    return load_tokenizer(spark, get_tokenizer_path(TOKENIZER_FILE, folder))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY)
