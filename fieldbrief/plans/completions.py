"""Jobs that run batch model inference and parse model call logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.functions.chat import build_chat_request
from fieldbrief.models import Model, ModelClient
from fieldbrief.models.stand_ins import FALLIBLE_MODEL, REPLAY_ROUTES, make_stub_model
from fieldbrief.operators import inference
from fieldbrief.operators.reports import preview
from fieldbrief.operators.waves import complete_into, run_in_waves
from fieldbrief.session import new_scratch_path
from fieldbrief.sources.store import KeyedTable
from fieldbrief.sources.tables import Source, TrialData


def generate_completions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: Model = FALLIBLE_MODEL,
) -> DataFrame:
    """Generate a completion per saved file, recording failed calls as rows instead of raising."""
    files = TrialData(spark, source).summary_files.select("file_id", "content")
    store = KeyedTable(
        spark, output or new_scratch_path(spark, "completions"), ["file_id"]
    )
    responses = complete_into(
        store, files, build_chat_request("content"), model, answer_as="reply"
    )
    return responses.select("file_id", "status", "reply", "error")


def generate_with_fallback(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    routes: Sequence[ModelClient] = REPLAY_ROUTES,
) -> DataFrame:
    """Replay logged requests, trying ``routes`` in order and recording which backend responded."""
    requests = inference.get_first_logged_calls(TrialData(spark, source).model_calls)
    store = KeyedTable(
        spark, output or new_scratch_path(spark, "calls"), ["request_id"]
    )
    model = make_stub_model(*routes)

    def replay_batch(batch: DataFrame) -> DataFrame:
        calls = inference.call_model(batch, F.struct(*batch.columns), model)
        status = "nvl2(backend, 'ok', 'failed') AS status"
        return calls.selectExpr(
            "request_id", "attempts", status, "backend", "body", "error"
        )

    pending = (
        requests.join(store.read(), store.keys, "anti") if store.exists() else requests
    )
    run_in_waves(pending, replay_batch, store, model)
    return store.read().drop("run_no")


def extract_completions(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the completion from each logged response, flagging failed, empty and unknown ones."""
    completions = inference.parse_logged_answers(
        TrialData(spark, source).model_calls, "request_id"
    )
    return completions.dropDuplicates(["call_id"])


def preview_reports(
    spark: SparkSession, source: Source, max_chars: int = 5_000
) -> DataFrame:
    """Return a truncated preview of each trial's latest final report."""
    return preview(
        inference.get_latest_reports(TrialData(spark, source).model_calls), max_chars
    )
