"""Generate reports and validate them against each style's format requirements.

A draft that fails validation is sent back to the model once with a list of its violations. The
revision replaces the draft only if it has fewer violations.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.functions.columns import evaluate_once, record
from fieldbrief.functions.text import SPACE_PATTERN, has_bullets, word_count
from fieldbrief.models import Model
from fieldbrief.operators.reports import REPORT_KEYS, build_final_request
from fieldbrief.operators.waves import complete_into
from fieldbrief.sources.store import KeyedTable


class ReportFormat(NamedTuple):
    """Length and structure requirements for a report. A printed page holds about 400 words."""

    min_words: int = 100
    max_words: int = 800
    min_parts: int = 3
    allows_bullets: bool = False


# Per-style overrides of the default format.
REPORT_FORMATS = {
    "quantified": ReportFormat(min_words=600, min_parts=4),
    "briefing": ReportFormat(min_parts=4, allows_bullets=True),
}

_REVISION_PROMPT = (
    "Rewrite the report from the same notes. It misses the brief as follows: %s."
)


def with_report_format(
    contexts: DataFrame, formats: Mapping[str, ReportFormat] = REPORT_FORMATS
) -> DataFrame:
    """Add each style's format as ``form`` and append its requirements to ``instruction``."""

    def to_struct(report_format: ReportFormat) -> Column:
        return record(
            **{name: F.lit(value) for name, value in report_format._asdict().items()}
        )

    overrides = (
        F.when(F.col("style") == style, to_struct(fmt))
        for style, fmt in formats.items()
    )
    instruction = F.format_string(
        "%s Write %d to %d words in at least %d paragraphs%s.",
        "instruction",
        "form.min_words",
        "form.max_words",
        "form.min_parts",
        F.expr("if(form.allows_bullets, '', ', without bullet lists')"),
    )
    format_col = F.coalesce(*overrides, to_struct(ReportFormat()))
    return contexts.withColumn("form", format_col).withColumn(
        "instruction", instruction
    )


def find_format_violations(report_col: str) -> Column:
    """Return an array of the report's violations of the format in the row's ``form`` column."""
    num_paragraphs = F.regexp_count(report_col, F.lit(rf"\n{SPACE_PATTERN}*\n")) + 1

    def check_format(num_words: Column) -> Column:
        return F.array(
            F.when(num_words < F.col("form.min_words"), "too short"),
            F.when(num_words > F.col("form.max_words"), "too long"),
            F.when(num_paragraphs < F.col("form.min_parts"), "too few paragraphs"),
            F.when(
                has_bullets(report_col) & ~F.col("form.allows_bullets"),
                "has bullet lists",
            ),
        )

    return F.array_compact(evaluate_once(word_count(report_col), check_format))


def write(contexts: DataFrame, model: Model, output_dir: str) -> DataFrame:
    """Draft each report and revise it once if invalid; ``faults`` lists remaining violations.

    The ``drafts`` and ``revisions`` tables are stored under ``output_dir``. If the revision request
    fails, the original draft is kept.
    """

    def run_completions(
        table_name: str, df: DataFrame, request: Column, output_col: str
    ) -> DataFrame:
        table = KeyedTable(
            contexts.sparkSession, f"{output_dir}/{table_name}", REPORT_KEYS
        )
        return complete_into(
            table, df, request, model, carried=["form"], answer_as=output_col
        )

    drafts = run_completions("drafts", contexts, build_final_request(), "report")
    drafts = drafts.withColumn("faults", find_format_violations("report"))
    invalid_drafts = drafts.filter("size(faults) > 0").select(
        *REPORT_KEYS, "report", "faults"
    )

    revision_prompt = F.format_string(_REVISION_PROMPT, F.array_join("faults", "; "))
    follow_up_messages = F.array(
        record(role=F.lit("assistant"), content="report"),
        record(role=F.lit("user"), content=revision_prompt),
    )
    request = record(
        messages=F.concat(build_final_request()["messages"], follow_up_messages)
    )
    revisions = run_completions(
        "revisions", contexts.join(invalid_drafts, REPORT_KEYS), request, "revision"
    )
    revisions = revisions.select(
        *REPORT_KEYS, "revision", find_format_violations("revision").alias("remaining")
    )
    return (
        drafts.join(revisions, REPORT_KEYS, "left")
        .withColumn(
            "is_revised",
            F.expr("isnotnull(revision) AND size(remaining) < size(faults)"),
        )
        .withColumn("report", F.expr("if(is_revised, revision, report)"))
        .withColumn(
            "faults", F.expr("array_join(if(is_revised, remaining, faults), '; ')")
        )
        .withColumn("words", word_count("report"))
        .select(
            *REPORT_KEYS, "status", "report", "words", "is_revised", "faults", "error"
        )
    )
