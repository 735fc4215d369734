"""Call a language model from Spark tasks and parse the model call log.

Calls are billed and nondeterministic, but Spark recomputes a DataFrame for every action. Jobs
therefore make them through :mod:`fieldbrief.operators.waves`, which persists the answers. A task
that fails partway repeats its calls on retry, but only one answer per request is ever stored.
"""

import functools
import json
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbrief.functions.chat import ANSWER_PATHS, parse_chat_response
from fieldbrief.functions.text import normalize_newlines
from fieldbrief.models.clients import (
    FALLBACK,
    HTTP_OK,
    PRIMARY,
    Model,
    ModelClient,
    ModelError,
)
from fieldbrief.session import get_parallelism

_CALL_RESULT_TYPE = pa.struct(
    {
        "attempts": pa.int32(),
        "backend": pa.string(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
_MAX_THREADS = 64


def get_max_concurrent_tasks(spark: SparkSession, model: Model) -> int:
    """Return the maximum number of tasks that may call the model concurrently."""
    if model.max_concurrent_calls is None:
        return get_parallelism(spark)
    return min(model.max_concurrent_calls, spark.sparkContext.defaultParallelism)


def call_model(df: DataFrame, request: Column, model: Model) -> DataFrame:
    """Send each row's ``request`` to the model, trying its routes in order until one succeeds.

    Adds ``attempts`` and either the responding ``backend`` and its raw ``body`` or the last route's
    ``error``. Null requests are skipped. Only the request column is serialized to Python. There is
    no shuffle; partitions are coalesced only if they exceed the model's concurrency limit.
    """
    num_threads = 1
    if model.max_concurrent_calls is not None:
        num_tasks = get_max_concurrent_tasks(df.sparkSession, model)
        df, num_threads = df.coalesce(num_tasks), min(
            model.max_concurrent_calls // num_tasks, _MAX_THREADS
        )
    send = functools.partial(_send, model.clients)

    @F.arrow_udf(from_arrow_type(_CALL_RESULT_TYPE))
    def call_model_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(num_threads) as pool:
            map_fn = pool.map if num_threads > 1 else map
            for requests in batches:
                yield pa.array(
                    list(map_fn(send, _to_pylist(requests))), _CALL_RESULT_TYPE
                )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each struct field.
    results = df.withColumn("_call", call_model_udf.asNondeterministic()(request))
    return results.select(*df.columns, "_call.*")


def run_completions(df: DataFrame, request: Column, model: Model) -> DataFrame:
    """Run :func:`call_model` and parse each response into an ``answer`` and a ``status``.

    The status is ``ok`` if there is an answer, and otherwise the ``parse_chat_response`` outcome.
    Rows with a null request keep their existing status. Unparseable responses go in ``error``.
    """
    response = parse_chat_response(
        "body", F.col("backend").isNull(), F.col("backend") == FALLBACK
    )
    outcome = F.col("_reply.outcome")
    is_answered = outcome.isin(*ANSWER_PATHS)
    is_unparseable = outcome.isin("bad_json", "unknown_shape")
    skipped_status = F.when(
        F.col("attempts") == 0, F.col("status") if "status" in df.columns else None
    )
    result_cols = {
        "status": skipped_status.when(is_answered, "ok").otherwise(outcome),
        "answer": F.when(is_answered, F.col("_reply.answer")),
        "error": F.when(is_unparseable, F.col("body")).otherwise(F.col("error")),
    }
    responses = call_model(df, request, model).withColumn("_reply", response)
    return responses.withColumns(result_cols).drop("_reply", "body")


def _to_pylist(values: pa.Array) -> list:
    """Convert an array to a list column by column, avoiding an Arrow scalar per nested value."""
    if pa.types.is_string(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_struct(values.type) and (field_names := values.type.names):
        items = [
            dict(zip(field_names, row))
            for row in zip(*map(_to_pylist, values.flatten()))
        ]
    elif pa.types.is_list(values.type) and len(values):
        elements = _to_pylist(values.values)
        offsets = values.offsets.to_numpy().tolist()
        items = [elements[start:end] for start, end in pairwise(offsets)]
    else:
        return values.to_pylist()
    valid_mask = values.is_valid().to_numpy(zero_copy_only=False).tolist()
    return [item if is_valid else None for item, is_valid in zip(items, valid_mask)]


def _send(clients: Sequence[ModelClient], request: dict | None) -> dict:
    if request is None:
        return {"attempts": 0}
    for attempt, client in enumerate(clients, start=1):
        route = PRIMARY if attempt == 1 else FALLBACK
        try:
            return {
                "attempts": attempt,
                "backend": route,
                "body": _encode_utf8(client(request)),
            }
        except ModelError as exc:
            error = str(exc)
        except Exception as exc:
            error = str(exc) or type(exc).__name__
    return {"attempts": len(clients), "error": _encode_utf8(error)}


def _encode_utf8(response: str | Mapping | None) -> bytes | None:
    if response is None:
        return None
    text = response if isinstance(response, str) else json.dumps(dict(response))
    return text.encode(errors="replace")


def is_failed_call() -> Column:
    """Check whether a logged call raised an error or did not return HTTP 200."""
    return F.col("error").isNotNull() | ~F.col("http_status").eqNullSafe(HTTP_OK)


def parse_logged_answers(model_calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``call_id``, ``extra_cols``, ``outcome`` and ``answer`` for each row of the log.

    Duplicate rows are kept so that callers can deduplicate after reducing the size of the answers.
    """
    response = parse_chat_response("body", is_failed_call(), F.col("route") == FALLBACK)
    return model_calls.select("call_id", *extra_cols, F.inline(F.array(response)))


def parse_logged_reports(model_calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract each final ``report`` and its trial from the log, via :func:`parse_logged_answers`."""
    answers = parse_logged_answers(
        model_calls.where("kind = 'report'"), "trial_id", *extra_cols
    )
    successful = answers.where(F.col("outcome").isin(*ANSWER_PATHS))
    return successful.select(
        "call_id", "trial_id", *extra_cols, normalize_newlines("answer").alias("report")
    )


def get_first_logged_calls(model_calls: DataFrame) -> DataFrame:
    """Return each request's earliest call on each route, in a column named after the route."""

    def get_first_call(route: str) -> Column:
        sort_key = F.when(F.col("route") == route, F.struct("called_at", "call_id"))
        return F.min_by(F.struct("error", "http_status", "body"), sort_key).alias(route)

    return model_calls.groupBy("request_id").agg(
        get_first_call(PRIMARY), get_first_call(FALLBACK)
    )


def get_latest_reports(model_calls: DataFrame) -> DataFrame:
    """Return the ``call_id`` and ``report`` of the latest final report for each trial."""
    answers = parse_logged_answers(
        model_calls.where("kind = 'report'"), "trial_id", "called_at"
    )
    return (
        answers.where("outcome = 'choices'")
        .groupBy("trial_id")
        .agg(F.max(F.struct("called_at", "call_id", "answer")).alias("latest"))
        .selectExpr("trial_id", "latest.call_id", "latest.answer AS report")
    )
