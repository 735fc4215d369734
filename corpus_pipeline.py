"""Corpus pipeline: quality filtering, deduplication, decontamination, PII masking, tokenization.

Every stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input columns, regardless of their names.
Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.llm.corpus import Corpus, load_default_tokenizer, get_surrogate_key
from fieldbrief.llm.decontamination import drop_contaminated
from fieldbrief.llm.frames import pack_rows, unpack_columns, unique_column_name
from fieldbrief.llm.near_duplicates import drop_near_duplicates
from fieldbrief.llm.pii import replace_personal_data
from fieldbrief.llm.quality import drop_low_quality, fit_quality_model
from fieldbrief.llm.tokenization import encode_and_decode
from fieldbrief.sources.store import ScratchTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely low-quality or toxic documents, using a model trained on the corpus labels.

    Texts that are null or contain no words are dropped, unless there are no training labels.
    Duplicate rows are treated identically.
    """
    corpus = Corpus(spark, sf_dir)
    return drop_low_quality(docs, fit_quality_model(corpus.documents, corpus.ratings))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping each group's smallest id.

    Duplicate rows are reduced to one. Null or blank texts and rows without an id are never
    considered duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that reproduce a benchmark item.

    Null and empty texts are kept. Duplicate rows are treated identically.
    """
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates. Rows with a null text or nothing to replace are
    unchanged. ``n_chars`` is not added if the input lacks it.
    """
    pii_types_col = unique_column_name(docs, "kinds")
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(spark), report_col=pii_types_col
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(pii_types_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        pseudonymized_df = pseudonymized_df.withColumn("n_chars", n_chars)
    return pseudonymized_df.drop(pii_types_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's ``token_ids``, token count, and the SHA-256 hash of the decoded tokens.

    Null texts produce no tokens, and duplicate rows are kept. Existing ``token_ids``, ``n_tokens``
    and ``decoded_sha256`` columns are overwritten; all other columns are preserved.
    """
    return encode_and_decode(
        pack_rows(docs, "text"), load_default_tokenizer(spark)
    ).select(
        *unpack_columns(docs.drop("token_ids", "n_tokens", "decoded_sha256")),
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", pseudonymize),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output in the shared directory.

    Each scratch table is released as soon as the next stage's table has been written.
    """
    docs = Corpus(spark, sf_dir).documents
    previous_table = None
    for _, stage in STAGES:
        table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.release()
        docs, previous_table = table.rows, table
    return docs
