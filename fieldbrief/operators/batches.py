"""Build requests for a batch endpoint and parse its replies, both as JSON Lines files.

A request line is ``{"id": ..., "request": ...}``, and a reply line ``{"id": ..., "status": 200,
"body": ...}``. The id is a hash of the report key and the full request, so replies can arrive in
any order, and a stale reply to a request that has since changed does not match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.functions.chat import ANSWER_PATHS
from fieldbrief.functions.jsontext import parse_json_variant, get_variant_string
from fieldbrief.functions.text import strip
from fieldbrief.models.clients import HTTP_OK
from fieldbrief.operators.reports import REPORT_KEYS, build_final_request


def build_request_lines(contexts_df: DataFrame, budget_chars: int) -> DataFrame:
    """Build one request per report; ``was_sent`` is false and ``line`` null if it is over budget."""
    context_chars = F.length("context").cast("long").alias("context_chars")
    line = F.when(F.col("was_sent"), F.to_json(F.struct("id", "request")))
    return (
        contexts_df.select(
            *REPORT_KEYS, context_chars, build_final_request().alias("request")
        )
        .withColumn("id", F.sha2(F.to_json(F.struct(*REPORT_KEYS, "request")), 256))
        .withColumn("was_sent", F.col("context_chars") <= budget_chars)
        .select(*REPORT_KEYS, "id", "context_chars", "was_sent", line.alias("line"))
    )


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the reply files under ``path``, one row per line with its ``file_path``.

    A JSON object yields its ``id``, plus its ``answer`` if present and the status is 200. Any other
    line is kept verbatim in ``unreadable``.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    reply = F.col("reply")
    is_ok = F.try_variant_get(reply, "$.status", "double") == HTTP_OK
    answer = strip(
        get_variant_string(reply, ANSWER_PATHS["choices"].replace("$", "$.body", 1))
    )
    parsed_reply = F.explode(F.array(parse_json_variant("value"))).alias("reply")
    return lines_df.select("_metadata.file_path", "value", parsed_reply).select(
        "file_path",
        get_variant_string(reply, "$.id").alias("id"),
        F.when(is_ok, F.nullif(answer, F.lit(""))).alias("answer"),
        F.when(reply.isNull(), F.col("value")).alias("unreadable"),
    )


def aggregate_replies(replies_df: DataFrame) -> DataFrame:
    """Count the ``replies`` per id and keep the lexicographically smallest ``answer``."""
    grouped = replies_df.filter("id IS NOT NULL").groupBy("id")
    return grouped.agg(F.count("*").alias("replies"), F.min("answer").alias("answer"))


def find_rejected_replies(replies_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return malformed lines and unmatched ids (deduplicated per file), each with a ``reason``."""
    malformed_df = replies_df.filter("unreadable IS NOT NULL").withColumn(
        "reason", F.lit("unreadable")
    )
    parsed_df = replies_df.filter("unreadable IS NULL").drop("answer").distinct()
    unmatched_df = parsed_df.join(requests_df, "id", "anti").withColumn(
        "reason", F.lit("unknown_id")
    )
    rejected_df = malformed_df.drop("answer").unionByName(unmatched_df)
    return rejected_df.selectExpr("file_path", "reason", "id", "unreadable AS line")


def resolve_requests(
    requests_df: DataFrame, reply_summary_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Resolve ``replies``, ``status`` and ``report`` for each row of :func:`build_request_lines`.

    A report in ``stored_df`` with the same id takes precedence over any reply. Other answered
    requests are flagged ``is_new``.
    """
    if stored_df is None:
        requests_df = requests_df.withColumn("report", F.lit(None).cast("string"))
    else:
        requests_df = requests_df.join(stored_df.select("id", "report"), "id", "left")
    status = F.expr(
        """CASE WHEN NOT was_sent THEN 'over_budget' WHEN report IS NOT NULL THEN 'ok'
                WHEN replies > 0 THEN 'failed' ELSE 'unanswered' END"""
    )
    return (
        requests_df.join(reply_summary_df, "id", "left")
        .fillna(0, "replies")
        .withColumn(
            "is_new", F.expr("was_sent AND report IS NULL AND answer IS NOT NULL")
        )
        .withColumn("report", F.expr("if(was_sent, coalesce(report, answer), NULL)"))
        .select(
            *REPORT_KEYS, "id", "replies", status.alias("status"), "report", "is_new"
        )
    )
