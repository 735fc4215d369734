"""Tests that streaming tables count each row exactly once across micro-batches and restarts."""

import datetime
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldbrief.domain import REPORT_PAGES
from fieldbrief.sources.store import KeyedTable
from fieldbrief.streaming import tables
from fieldbrief.streaming.runner import StreamOptions, read_inbox
from tests import builders as make
from tests.compare import assert_rows_equal, collect_rows, utc_datetime
from tests.doubles import make_echo_client


def write_file_atomically(inbox: Path, table: str, rows: list[dict]) -> None:
    """Write a Parquet file under a hidden name, then rename it once it is complete."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(make.build_arrow_table(table, rows), inbox / ".arriving")
    (inbox / ".arriving").rename(inbox / f"{uuid.uuid4().hex}.parquet")


@pytest.fixture
def catch_up(spark, tmp_path, output):
    """Provide a runner that streams each row list as a micro-batch and returns the final table."""

    def run(start_stream, table: str, *batches: list[dict]):
        for rows in batches:
            write_file_atomically(tmp_path / "inbox", table, rows)
        stream_df = read_inbox(
            spark, table, str(tmp_path / "inbox"), max_files_per_batch=1
        )
        return start_stream(
            stream_df, output=output, options=StreamOptions(state_partitions=2)
        ).final()

    return run


def test_deduplicates_plots_across_restarts(spark, catch_up):
    run = partial(catch_up, tables.regional_benchmarks, "plots")
    first = make.plot(1, grain=100, plot__loaded_at=utc_datetime(2024, 11, 1))
    late = make.plot(2, grain=200, stand=5, plot__loaded_at=utc_datetime(2020, 1, 1))
    assert collect_rows(run([first, first]), "readings") == [(1,)]
    assert_rows_equal(
        run([first, late, make.plot(3, state=None, grain=1)]).drop("state", "crop"),
        [
            ("yield", 2, 150, datetime.datetime(2024, 11, 1)),
            ("stand", 1, 5, datetime.datetime(2020, 1, 1)),
        ],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_out_of_order_record_is_counted_but_does_not_overwrite_latest(catch_up):
    run = partial(catch_up, tables.current_records, "page_records")
    old = make.record(1, 3, {"pH": 6})
    new = make.record(1, 3, None)
    other = make.record(2, 3, "x")
    run([new, other])
    assert_rows_equal(
        run([old], [new, old]).select("record_id", "record_json", "versions"),
        [(new["record_id"], None, 2), (other["record_id"], "x", 1)],
    )


def test_only_latest_record_is_sent_to_model(catch_up, calls):
    start_stream = partial(
        tables.page_comparisons,
        trials=make.build_dataframe("trials", [make.trial(1)]),
        comparative_files=make.build_dataframe(
            "comparative_files", [make.make_benchmark_file(3, {"pH": 7})]
        ),
        templates=make.build_dataframe(
            "comparison_templates", [{"page": 3, "template": "{trial_data}"}]
        ),
        model=calls.model(make_echo_client()),
    )
    old, new, malformed = (
        make.record(1, 3, content) for content in ({"pH": 5}, {"pH": 6}, "{")
    )

    def run(*batches: list[dict]) -> tuple[list[tuple], int]:
        stored_df = catch_up(start_stream, "page_records", *batches)
        return collect_rows(stored_df, "status", "summary"), len(calls.new())

    assert run([new, new]) == ([("ok", '{"pH": 6}')], 1)
    assert run([old], [new]) == ([("ok", '{"pH": 6}')], 0)
    assert run([malformed]) == ([("bad_record", None)], 0)


def test_restart_with_backlog_picks_up_edited_benchmark(catch_up, calls):
    records = [make.record(1, page, {}) for page in (3, 4)]

    def run(ph_level: int, *batches: list[dict], **options) -> tuple[list[tuple], int]:
        files = [
            make.make_benchmark_file(3, {"pH": ph_level}),
            make.make_benchmark_file(4, {"N": 4}),
        ]
        templates = [
            {"page": page, "template": "{comparative_data}"} for page in (3, 4)
        ]
        start_stream = partial(
            tables.page_comparisons,
            trials=make.build_dataframe("trials", [make.trial(1)]),
            comparative_files=make.build_dataframe("comparative_files", files),
            templates=make.build_dataframe("comparison_templates", templates),
            model=calls.model(make_echo_client()),
            **options,
        )
        stored_df = catch_up(start_stream, "page_records", *batches)
        return sorted(collect_rows(stored_df, "summary")), len(calls.new())

    assert run(7, records) == ([('{"N": 4}',), ('{"pH": 7}',)], 2)
    backlog_df = make.build_dataframe("page_records", records)
    assert run(6, backlog=backlog_df) == ([('{"N": 4}',), ('{"pH": 6}',)], 1)


def test_ready_at_is_earliest_time_all_pages_were_present(catch_up):
    def make_file(page: int | str, day: int, content: str = "text") -> dict:
        return make.make_saved_file(
            1, page, content, modified_at=utc_datetime(2024, 6, day)
        )

    def run(*batches: list[dict]) -> list[tuple]:
        stored_df = catch_up(tables.report_readiness, "summary_files", *batches)
        return collect_rows(stored_df, "pages_present", "missing_pages", "ready_at")

    initial_files = [make_file(page, 2) for page in REPORT_PAGES if page not in (3, 10)]
    assert run(
        [
            *initial_files,
            make_file(3, 1, " \n"),
            make_file("page10_page_summary.txt.bak", 1),
        ]
    ) == [(7, "3,10", None)]
    ready_rows = run(
        [make_file(3, 9), make_file(10, 4)], [make_file("page03_page_summary.txt", 5)]
    )
    assert ready_rows == [(9, "", datetime.datetime(2024, 6, 5))]


def test_crash_after_merge_commit_does_not_double_count(catch_up, monkeypatch):
    run = partial(catch_up, tables.endpoint_health, "model_calls")
    called_at = utc_datetime(2024, 6, 2, 1)
    successful_call = make.make_logged_call(1, "{}", called_at=called_at, latency_ms=10)
    throttled_call = make.make_logged_call(
        2, None, called_at=called_at, latency_ms=30, http_status=429
    )
    original_commit = KeyedTable._commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("power cut")

    run([successful_call])
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(KeyedTable, "_commit", commit_then_crash)
        run([throttled_call, successful_call])
    assert collect_rows(run()) == [
        (datetime.date(2024, 6, 2), "primary", 2, 1, 1, 20.0, 30)
    ]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    options = StreamOptions(interval="100 milliseconds", state_partitions=1)
    stream = tables.endpoint_health(
        read_inbox(spark, "model_calls", str(inbox)), output, options
    )
    try:
        for expected in (1, 2):
            write_file_atomically(
                inbox, "model_calls", [make.make_logged_call(expected, "{}")]
            )
            stream.query.processAllAvailable()
            assert stream.table.read().first().calls == expected
    finally:
        stream.query.stop()
