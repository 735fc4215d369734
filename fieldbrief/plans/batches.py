"""Jobs that generate final reports via a batch endpoint, which returns response files hours later."""

from pyspark.sql import DataFrame, SparkSession

from fieldbrief.operators import batches, reports
from fieldbrief.operators.reports import REPORT_KEYS
from fieldbrief.session import new_scratch_path
from fieldbrief.sources.store import KeyedTable, StoredTable, materialized
from fieldbrief.sources.tables import Source, TrialData


def export_batch_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    budget_chars: int = 12_000,
) -> DataFrame:
    """Export final-report ``requests`` as JSON Lines with ids; list oversized ones in ``over_budget``.

    The ``batch`` table maps each id to its request for :func:`load_batch_replies`.
    Re-exporting skips requests whose responses are already stored.
    """
    output = output or new_scratch_path(spark, "batch")
    data = TrialData(spark, source)
    folder_texts_df = reports.concat_folder_texts(data.summary_files).filter(
        "pages > 0"
    )
    lines_df = batches.build_request_lines(
        reports.with_contexts(folder_texts_df, data.report_styles), budget_chars
    )
    batch_df = StoredTable(spark, f"{output}/batch").write(lines_df)
    pending_df = batch_df.filter("was_sent")
    store = KeyedTable(spark, f"{output}/reports", REPORT_KEYS)
    if store.exists():
        pending_df = pending_df.join(
            materialized(store.read().select("id")), "id", "anti"
        )
    _write_json_lines(pending_df, f"{output}/requests")
    over_budget_df = batch_df.filter("NOT was_sent").select(
        *REPORT_KEYS, "context_chars"
    )
    StoredTable(spark, f"{output}/over_budget").write(over_budget_df)
    return batch_df.drop("line")


def load_batch_replies(
    spark: SparkSession, source: str, replies: str = ""
) -> DataFrame:
    """Store the reports returned by a batch endpoint and export the remaining requests for retry.

    ``source`` is the output folder of :func:`export_batch_requests`. ``replies`` is the endpoint's
    response folder, by default ``replies`` under ``source``. Each response is written to
    ``reports`` once. Malformed or unmatched lines go to ``quarantine``, and failed or unanswered
    requests go to ``retry`` unchanged. Responses to those retries can be loaded the same way, from
    the same folder or a different one.
    """
    batch_df = StoredTable(spark, f"{source}/batch").read()
    requests_df = batch_df.select(*REPORT_KEYS, "id", "was_sent")
    replies_df = materialized(
        batches.read_replies(spark, replies or f"{source}/replies")
    )
    StoredTable(spark, f"{source}/quarantine").write(
        batches.find_rejected_replies(replies_df, requests_df)
    )

    store = KeyedTable(spark, f"{source}/reports", REPORT_KEYS)
    stored_df = store.read() if store.exists() else None
    resolved_df = materialized(
        batches.resolve_requests(
            requests_df, batches.aggregate_replies(replies_df), stored_df
        )
    )
    new_reports_df = resolved_df.filter("is_new").select(*REPORT_KEYS, "id", "report")
    if stored_df is None or not new_reports_df.isEmpty():
        store.merge(new_reports_df)
    retry_ids_df = materialized(
        resolved_df.filter("status IN ('failed', 'unanswered')").select("id")
    )
    _write_json_lines(batch_df.join(retry_ids_df, "id", "semi"), f"{source}/retry")
    return resolved_df.select(*REPORT_KEYS, "replies", "status", "report")


def _write_json_lines(requests_df: DataFrame, path: str) -> None:
    StoredTable(requests_df.sparkSession, path, file_format="text").write(
        requests_df.select("line")
    )
