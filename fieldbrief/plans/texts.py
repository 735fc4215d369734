"""Jobs that parse saved summaries and validate model-generated text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import FOLDER_KEYS
from fieldbrief.learning.voices import fit_tone_classifier, load_builtin_examples
from fieldbrief.operators import grounding, quality, texts, tone
from fieldbrief.operators.claims import check_claims
from fieldbrief.operators.inference import parse_logged_reports
from fieldbrief.operators.paraphrases import merge_paraphrases
from fieldbrief.operators.skew import repartition_to_cores
from fieldbrief.sources.tables import Source, TrialData, read_table


def order_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each saved summary's page and position within its trial's report."""
    ordered = texts.order_pages(TrialData(spark, source).summary_files)
    return ordered.select("file_id", *FOLDER_KEYS, "file_name", "page", "slot_no")


def split_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Split saved summaries into ground truth, technical understanding and sales takeaway."""
    return texts.split_sections(_load_texts(TrialData(spark, source)))


def dedupe_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate statements across each trial's summaries, keeping the first occurrence."""
    return texts.dedupe_statements(_load_texts(TrialData(spark, source)))


def merge_paraphrased_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Drop statements that paraphrase an earlier statement."""
    return merge_paraphrases(_load_texts(TrialData(spark, source)))


def check_output_contract(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each saved summary has the required length and sections, and no bullet points."""
    data = TrialData(spark, source)
    return quality.check_text_format(_load_texts(data), data.comparison_templates)


def check_grounding(spark: SparkSession, source: Source) -> DataFrame:
    """List the numbers in each page summary that do not appear in its source record."""
    data = TrialData(spark, source)
    return grounding.check_grounding(_load_texts(data), data.page_records)


def trace_comparison_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each number in the saved comparisons to the record, the benchmark or their gap."""
    data = TrialData(spark, source)
    files = data.comparative_files
    return grounding.trace_figures(
        _load_texts(data), data.page_records, data.trials, files
    )


def audit_final_reports(spark: SparkSession, source: Source) -> DataFrame:
    """List the numbers in each logged final report that appear in none of its trial's summaries."""
    data = TrialData(spark, source)
    return grounding.audit_reports(
        parse_logged_reports(data.model_calls), _load_texts(data)
    )


def check_report_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the qualitative claims in comparisons are supported by the trial's data."""
    data = TrialData(spark, source)
    texts_df = _load_texts(data)
    return check_claims(
        texts_df, data.page_records, data.trials, data.comparative_files, data.regimes
    )


def check_report_tone(
    spark: SparkSession, source: Source, style: str = "", examples: DataFrame | str = ""
) -> DataFrame:
    """Flag logged final reports with the wrong tone, such as sales language in a neutral report.

    Each report is checked against its logged ``style``, falling back to the ``style`` argument.
    ``examples`` supplies custom labelled training sentences, as a DataFrame or table location.
    """
    data = TrialData(spark, source)
    calls = data.model_calls
    logged_style = F.col("style") if "style" in calls.columns else F.lit(None)
    calls = calls.withColumn(
        "style", F.coalesce(logged_style, F.lit(style or None)).cast("string")
    )
    if isinstance(examples, str):
        examples = (
            read_table(spark, "examples", examples)
            if examples
            else load_builtin_examples(spark)
        )
    reports = parse_logged_reports(calls, "style").dropDuplicates(["call_id"])
    return tone.check_tone(
        tone.measure_tone(reports, fit_tone_classifier(examples)), data.report_styles
    )


def _load_texts(data: TrialData) -> DataFrame:
    return texts.extract_saved_texts(repartition_to_cores(data.summary_files))
