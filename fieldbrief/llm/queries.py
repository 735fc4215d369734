"""Jobs that apply each corpus operator to a full table, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.llm import alignment, byte_tokenization
from fieldbrief.llm.corpus import (
    BYTE_RANK_FILE,
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    Corpus,
    load_default_tokenizer,
    get_surrogate_key,
    get_tokenizer_path,
)
from fieldbrief.llm.decontamination import find_contamination
from fieldbrief.llm.extraction import extract_main_text, fit_token_weights
from fieldbrief.llm.language import fit_language_model, identify_language
from fieldbrief.llm.licenses import scan_licenses
from fieldbrief.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from fieldbrief.llm.neighbours import build_index, find_nearest_neighbours
from fieldbrief.llm.pii import replace_personal_data
from fieldbrief.llm.ppm import fit_ppm_model
from fieldbrief.llm.quality import fit_quality_model, grade_quality
from fieldbrief.llm.scoring import score_texts
from fieldbrief.llm.tokenization import encode_and_decode
from fieldbrief.llm.unigram import fit_unigram_model
from fieldbrief.sources.store import materialized


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity of at least 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(Corpus(spark, data_dir).documents, config)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = Corpus(spark, data_dir).documents.select(
        "doc_id", "text", "lang", _is_held_out(1, of=3)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    predictions = identify_language(docs.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(docs, load_default_tokenizer(spark, tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and add-one smoothed unigram models.

    Both models are trained on the six sevenths of the documents that are not held out.
    """
    docs = Corpus(spark, data_dir).documents.select(
        "doc_id", "text", _is_held_out(2, of=7)
    )
    train_docs = docs.filter(~F.col("held_out"))
    unigram = fit_unigram_model(train_docs)
    ppm = fit_ppm_model(train_docs)
    return score_texts(docs, {"words": unigram, "ppm": ppm}).select(
        "doc_id",
        "held_out",
        F.col("words.n_items").alias("n_tokens"),
        F.col("words.n_seen").alias("n_known"),
        F.lit(unigram.training_items).cast("long").alias("train_tokens"),
        F.col("words.log10").alias("base_score"),
        F.col("ppm.log10").alias("score"),
        (-F.col("ppm.log10") / F.log10(F.lit(2)) / F.col("ppm.n_items")).alias(
            "bits_per_byte"
        ),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with weights fitted on the pages that have article markup."""
    pages = Corpus(spark, data_dir).pages.select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_token_weights(pages)).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is well written and non-toxic."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    return grade_quality(docs, fit_quality_model(docs, corpus.ratings)).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their locations."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    return find_contamination(docs, corpus.benchmark).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = Corpus(spark, data_dir).embeddings
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report the kinds replaced."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    pseudonymized = replace_personal_data(
        docs, get_surrogate_key(spark), report_col="kinds"
    )
    return pseudonymized.withColumn("n_replaced", F.size("kinds"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive category."""
    return scan_licenses(Corpus(spark, data_dir).documents)


def byte_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    tokenizer = byte_tokenization.load_rank_file(
        spark, get_tokenizer_path(BYTE_RANK_FILE, tokenizer_dir)
    )
    return byte_tokenization.encode_and_decode(docs, tokenizer, packed=True).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score links by frequency."""
    byte_tokenizer = byte_tokenization.load_tokenizer_json(
        spark, get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    )
    sp_model = alignment.load_sentencepiece_model(
        spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    docs = Corpus(spark, data_dir).documents
    count_cols = ["n_a", "n_b", "n_groups"]
    fields = [*count_cols, "n_overlaps", "groups", "links"]
    aligned = alignment.align_tokens(
        docs, alignment.PrefixSpaceTokenizer(byte_tokenizer), sp_model, fields=fields
    )
    digest = F.expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    alignments = materialized(
        aligned.select("doc_id", *count_cols, "n_overlaps", "links", digest)
    )
    return alignment.score_links(alignments, alignment.count_links(alignments)).select(
        "doc_id",
        *count_cols,
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_overlaps"
    )


def _is_held_out(remainder: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == remainder).alias("held_out")
