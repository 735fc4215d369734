"""Tests for storing page summaries and refreshing them without redundant model calls."""

from pathlib import Path

import pytest

from fieldbrief.domain import TRIAL_PAGE_KEYS
from fieldbrief.models import Model
from fieldbrief.models.stand_ins import PAGE_MODEL, count_colons
from fieldbrief.operators.configs import page_configs
from fieldbrief.operators.prompts import make_summary_prompt_builder
from fieldbrief.operators.summaries import refresh_summaries
from fieldbrief.operators.waves import RunReport
from fieldbrief.plans import pages
from fieldbrief.sources.store import KeyedTable, StoredTable
from tests.builders import make_config_files, build_dataframe, record
from tests.compare import assert_rows_equal, collect_rows
from tests.doubles import make_echo_client


@pytest.fixture
def store(spark, output) -> KeyedTable:
    return KeyedTable(spark, output, TRIAL_PAGE_KEYS)


@pytest.fixture(scope="module")
def build_prompts():
    return make_summary_prompt_builder(
        page_configs(build_dataframe("config_files", make_config_files(1)))
    )


def load(*records: dict):
    return build_dataframe("page_records", records)


def test_rejected_pages_skip_model_and_failed_calls_do_not_abort_run(
    spark, source_of, output, calls
):
    records = [record(1, 1, {"a": 1}), record(2, 1, {"hail": 1})]
    records += [record(3, 1, "[]"), record(4, 2, {})]
    source = source_of(page_records=records, config_files=make_config_files(1))
    summaries_df = pages.summarize_pages(
        spark, source, output, calls.model(make_echo_client(fail_on="hail"))
    )
    assert [
        [message["role"] for message in request["messages"]] for request in calls.new()
    ] == [["user"]] * 2

    assert collect_rows(
        summaries_df.filter("summary IS NOT NULL"), "trial_id", "status"
    ) == [(1, "ok")]
    assert_rows_equal(
        StoredTable(spark, f"{output}/rejects")
        .read()
        .select("trial_id", "reason", "error"),
        [
            (2, "failed", "endpoint down"),
            (3, "bad_record", None),
            (4, "bad_config", None),
        ],
    )
    assert calls.new() == []


def test_refresh_calls_model_only_for_new_and_changed_records(
    store, build_prompts, calls
):
    model = calls.model(count_colons)
    late_record = record(4, 1, {"old": 1, "older": 2})
    first_batch = [record(trial_id, 1, {"a": 1}) for trial_id in (1, 2, 3, 4)] + [
        record(5, 1, None)
    ]
    changed = record(2, 1, {"a": 1, "b": 2})
    unchanged = record(3, 1, {"a": 1})
    new = record(6, 1, {})
    second_batch_df = load(
        first_batch[0], changed, unchanged, late_record, record(5, 1, None), new, new
    )

    assert refresh_summaries(
        load(*first_batch), store, build_prompts, model
    ) == RunReport(1, 5, 4)
    assert len(calls.new()) == 4
    assert refresh_summaries(second_batch_df, store, build_prompts, model) == RunReport(
        2, 4, 2
    )
    assert len(calls.new()) == 2
    assert_rows_equal(
        store.read().select("trial_id", "run_no", "outcome", "status", "summary"),
        [
            (1, 1, "inserted", "ok", "6"),
            (2, 2, "updated", "ok", "7"),
            (3, 2, "reused", "ok", "6"),
            (4, 1, "inserted", "ok", "6"),
            (5, 2, "reused", "bad_record", None),
            (6, 2, "inserted", "ok", "5"),
        ],
    )

    version = store.latest_version()
    assert refresh_summaries(second_batch_df, store, build_prompts, model) == RunReport(
        3, 0, 0
    )
    assert calls.new() == [] and store.latest_version() == version


def test_interrupted_run_resumes_from_last_commit(
    store, output, build_prompts, calls, monkeypatch
):
    records_df = load(
        *(record(trial_id, 1, {"id": trial_id}) for trial_id in range(30))
    )
    original_merge = store.merge

    def interrupt_after_first_merge(changes, notes):
        if store.exists():
            changes.limit(2).write.parquet(f"{output}/version=2/_temporary")
            raise KeyboardInterrupt
        return original_merge(changes, notes)

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(store, "merge", interrupt_after_first_merge)
        refresh_summaries(
            records_df, store, build_prompts, Model([count_colons], rows_per_task=3)
        )
    committed_count = store.read().count()
    assert 0 < committed_count < 30 and Path(output, "version=2").exists()

    report = refresh_summaries(
        records_df, store, build_prompts, calls.model(count_colons)
    )
    assert report.model_calls == len(calls.new()) == 30 - committed_count
    assert sorted(collect_rows(store.read(), "trial_id")) == [
        (trial_id,) for trial_id in range(30)
    ]


def test_failed_calls_are_retried_only_when_retry_failed_is_set(
    spark, source_of, output
):
    source = source_of(
        page_records=[record(1, 1, {})], config_files=make_config_files(1)
    )

    def refresh_and_get_status(model: Model, **options) -> str:
        return (
            pages.refresh_page_summaries(spark, source, output, model, **options)
            .first()
            .status
        )

    assert refresh_and_get_status(Model([make_echo_client(fail_on="")])) == "failed"
    assert refresh_and_get_status(Model([make_echo_client()])) == "failed"
    assert (
        refresh_and_get_status(Model([make_echo_client()]), retry_failed=True) == "ok"
    )


def test_resuming_dry_run_with_real_model_raises(store, build_prompts):
    refresh_summaries(load(record(1, 1, {})), store, build_prompts, PAGE_MODEL)
    with pytest.raises(ValueError, match="use a new output"):
        refresh_summaries(load(), store, build_prompts, Model([make_echo_client()]))
