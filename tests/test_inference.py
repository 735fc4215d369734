"""Tests for model inference. All prompts, responses and tokens are synthetic."""

import io
import json
import os
import time
import urllib.error
import urllib.request
import urllib.response
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fieldbrief.functions.chat import build_chat_request
from fieldbrief.models import HttpChatClient, Model, ModelError, clients
from fieldbrief.models.stand_ins import build_chat_reply
from fieldbrief.operators.inference import _to_pylist, run_completions
from fieldbrief.plans import completions
from tests.builders import make_saved_file
from tests.compare import assert_rows_equal, collect_rows
from tests.doubles import make_echo_client


def ask(model: Model, *prompts: str) -> DataFrame:
    prompts_df = SparkSession.active().createDataFrame(
        [(prompt,) for prompt in prompts], "prompt string"
    )
    return run_completions(
        prompts_df.repartition(16), build_chat_request("prompt"), model
    )


def test_to_pylist_preserves_nulls_in_sliced_nested_arrays():
    turns = [
        {"role": "system", "content": None},
        None,
        {"role": "user", "content": "é\0"},
    ]
    requests = [
        {"messages": messages, "n": n}
        for messages, n in [(turns, 1), ([], None), (None, 3)]
    ]
    requests = [*requests, None, *requests]
    for start in range(len(requests) + 1):
        assert _to_pylist(pa.array(requests)[start:]) == requests[start:]


def test_fallback_is_called_once_and_only_after_primary_fails(calls):
    model = Model(
        [make_echo_client(fail_on="down"), calls.watch(make_echo_client(fail_on="all"))]
    )
    answers_df = ask(model, "Error bars overlap", "first down", "all down")
    assert_rows_equal(
        answers_df.select("status", "attempts", "backend", "answer", "error"),
        [
            ("ok", 1, "primary", "Error bars overlap", None),
            ("ok", 2, "fallback", "first down", None),
            ("failed", 2, None, None, "endpoint down"),
        ],
    )
    assert len(calls.new()) == 2


def test_response_without_answer_is_flagged_and_not_retried(calls):
    model = Model(
        [
            lambda request: request["messages"][0]["content"],
            calls.watch(make_echo_client()),
        ]
    )
    answers_df = ask(model, '{"choices": []}', '{"output": "x"}', "<html>")
    assert_rows_equal(
        answers_df.select("status", "answer", "error"),
        [("empty_response", None, None)] * 2 + [("bad_json", None, "<html>")],
    )
    assert calls.new() == []


def test_fallback_supports_alternative_response_formats():
    model = Model(
        [
            make_echo_client(fail_on=""),
            lambda request: request["messages"][0]["content"],
        ]
    )
    answers_df = ask(
        model, '{"predictions": [{"content": " a "}]}', '{"output": "b"}', '{"c": 1}'
    )
    assert_rows_equal(
        answers_df.select("status", "answer", "error"),
        [("ok", "a", None), ("ok", "b", None), ("unknown_shape", None, '{"c": 1}')],
    )


def test_invalid_client_return_type_fails_only_that_call():
    model = Model(
        [lambda request: 7 if "odd" in str(request) else build_chat_reply("fine")]
    )
    assert_rows_equal(
        ask(model, "odd", "even").select("status"), [("failed",), ("ok",)]
    )


@pytest.mark.parametrize("limit, most", [(2, 2), (9, 9), (None, 4)])
def test_calls_run_concurrently_within_the_limit(limit, most):
    def timed_client(_: dict) -> dict:
        start = time.monotonic()
        time.sleep(0.1)
        return build_chat_reply(f"{start} {time.monotonic()}")

    answers_df = ask(
        Model([timed_client], max_concurrent_calls=limit), *map(str, range(40))
    )
    intervals = [
        tuple(map(float, answer.split()))
        for (answer,) in collect_rows(answers_df, "answer")
    ]
    in_flight = [
        sum(start <= timestamp < end for start, end in intervals)
        for timestamp, _ in intervals
    ]
    assert 1 < max(in_flight) <= most


def test_actions_on_stored_replies_do_not_call_the_model_again(spark, source_of, calls):
    source = source_of(
        summary_files=[make_saved_file(1, page, "same text") for page in (1, 3, 4)]
    )
    replies_df = completions.generate_completions(
        spark, source, model=calls.model(make_echo_client())
    )
    assert len(calls.new()) == 3
    assert replies_df.count() == replies_df.filter("reply = 'same text'").count() == 3
    assert calls.new() == []


def test_crashed_task_is_retried_without_duplicating_replies(
    spark, source_of, tmp_path
):
    crash_marker = tmp_path / "has_died"

    def crash_once(request: dict) -> dict:
        if request["messages"][0]["content"] == "7" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return build_chat_reply(request["messages"][0]["content"])

    source = source_of(
        summary_files=[make_saved_file(1, page, str(page)) for page in range(20)]
    )
    replies_df = completions.generate_completions(
        spark, source, model=Model([crash_once], 4)
    )
    assert crash_marker.exists()
    assert_rows_equal(replies_df.select("reply"), [(str(page),) for page in range(20)])


def test_task_size_is_bounded_and_reruns_send_only_changed_rows(spark, output, calls):
    def reply_with_task_id(_: dict) -> dict:
        return build_chat_reply(str(TaskContext.get().taskAttemptId()))

    def run(contents: list[str]) -> DataFrame:
        files_df = spark.createDataFrame(
            list(enumerate(contents)), "file_id long, content string"
        )
        model = Model(
            [calls.watch(reply_with_task_id)], max_concurrent_calls=1, rows_per_task=20
        )
        return completions.generate_completions(
            spark, {"summary_files": files_df}, output, model
        )

    task_sizes = collect_rows(run(["text"] * 60).groupBy("reply").count(), "count")
    assert len(calls.new()) == 60 and len(task_sizes) == 3 and max(task_sizes) < (30,)
    assert run(["text"] * 49 + ["changed"]).count() == 50
    assert [request["messages"][0]["content"] for request in calls.new()] == ["changed"]


@pytest.mark.parametrize("routes, limit", [([], None), ([print], 0)])
def test_model_rejects_empty_routes_or_zero_concurrency(routes, limit):
    with pytest.raises(ValueError):
        Model(routes, limit)


def test_http_client_posts_request_with_bearer_token(monkeypatch):
    posted = []

    def fake_urlopen(request: urllib.request.Request, timeout: float):
        posted.append(
            (request.get_header("Authorization"), json.loads(request.data), timeout)
        )
        return urllib.response.addinfourl(
            io.BytesIO("é".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("CHAT_TOKEN", "made-up")
    client = HttpChatClient("https://chat.invalid/v1", "CHAT_TOKEN", {"model": "m"}, 5)
    assert client({"messages": []}) == "é"
    assert posted == [("Bearer made-up", {"model": "m", "messages": []}, 5)]


@pytest.mark.parametrize(
    "status, headers, waits",
    [(400, {}, []), (429, {"Retry-After": "7"}, [7, 7, 7]), (503, {}, [1.5, 3, 6])],
)
def test_http_client_backs_off_on_retryable_errors_then_raises(
    monkeypatch, status, headers, waits
):
    def raise_http_error(request: urllib.request.Request, timeout: float):
        raise urllib.error.HTTPError(
            request.full_url, status, "", headers, io.BytesIO(b"not now")
        )

    sleep_durations = []
    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    monkeypatch.setattr(clients, "time", SimpleNamespace(sleep=sleep_durations.append))
    with pytest.raises(ModelError, match=f"HTTP {status}: not now"):
        HttpChatClient("https://chat.invalid/v1", retries=3)({"messages": []})
    assert sleep_durations == pytest.approx(waits, rel=1 / 3)
