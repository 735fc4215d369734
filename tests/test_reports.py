"""Tests for the final report workflows."""

import hashlib
import json
from pathlib import Path

import pytest

from fieldbrief.domain import FULL_RATE_FIELD
from fieldbrief.models import Model
from fieldbrief.models.stand_ins import build_chat_reply, digest_context
from fieldbrief.operators.reports import PAGE_SEPARATOR
from fieldbrief.operators.summaries import read_all_kinds, get_summary_store
from fieldbrief.plans import workflow
from fieldbrief.sources.store import StoredTable
from tests import builders as make
from tests.builders import make_saved_file, style
from tests.compare import assert_rows_equal, collect_rows
from tests.doubles import make_echo_client


def condense_in_python(texts: list[str], limit: int) -> tuple[int, int, str]:
    chunks = [
        text[i : i + limit] for text in texts for i in range(0, len(text) or 1, limit)
    ]
    num_levels = num_calls = 0
    while num_levels == 0 or len(chunks) > 1:
        batches = chunks[:1]
        for chunk in chunks[1:]:
            if len(merged := batches[-1] + PAGE_SEPARATOR + chunk) <= limit:
                batches[-1] = merged
            else:
                batches.append(chunk)
        chunks = [hashlib.sha256(batch.encode()).hexdigest() * 20 for batch in batches]
        num_levels = num_levels + 1
        num_calls = num_calls + len(batches)
    return num_levels, num_calls, chunks[0]


@pytest.fixture
def two_trials(source_of) -> str:
    return source_of(
        trials=[make.trial(1), make.trial(2)],
        plots=[make.plot(1, **{FULL_RATE_FIELD: 170})],
        page_records=[make.record(1, 1, {"a": 1}), make.record(2, 1, {"hail": 1})],
        config_files=make.make_config_files(1),
        comparative_files=[make.make_benchmark_file(1, {"stale": 1})],
        comparison_templates=[
            {"page": 1, "template": "{trial_data} vs {comparative_data}"}
        ],
        report_styles=[style("plain"), style("verdict", "comparison")],
    )


def test_workflow_uses_fresh_benchmarks_and_isolates_failures(
    spark, two_trials, output
):
    model = Model([make_echo_client(fail_on="hail")])
    reports_df = workflow.run_trial_reports(spark, two_trials, output, model)
    assert_rows_equal(
        reports_df.select("trial_id", "pages_used", "pages_rejected", "status"),
        [(1, 1, 0, "ok"), (2, 0, 1, "no_pages")] * 2,
    )
    summaries_df = spark.read.parquet(f"{output}/summaries")
    comparison = (
        summaries_df.filter("trial_id = 1 AND kind = 'comparison'").first().summary
    )
    assert json.loads(comparison.partition(" vs ")[2])["avg_full_rate_n_applied"] == 170
    rejects_df = (
        StoredTable(spark, f"{output}/rejects")
        .read()
        .select("trial_id", "kind", "reason")
    )
    assert_rows_equal(rejects_df, [(2, "page", "failed"), (2, "comparison", "failed")])
    assert len(list(Path(output).rglob("page1_comparative_metrics.json"))) == 1


def test_restarted_workflow_skips_completed_stages(
    spark, two_trials, output, calls, monkeypatch
):
    def run():
        return workflow.run_trial_reports(
            spark,
            two_trials,
            output,
            calls.model(make_echo_client()),
            calls.model(digest_context),
        )

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(workflow, "complete_into", raise_interrupt)
        run()
    assert [len(request["messages"]) for request in calls.new()] == [1] * 4

    completed_rows = collect_rows(run())
    assert [len(request["messages"]) for request in calls.new()] == [2] * 4
    assert_rows_equal(run(), completed_rows)
    assert calls.new() == []


def test_retry_after_outage_calls_model_only_for_failed_rows(
    spark, two_trials, output, calls
):
    def run(page_client, folder=output, **options):
        models = calls.model(page_client), calls.model(digest_context)
        return workflow.run_trial_reports(spark, two_trials, folder, *models, **options)

    expected_rows = collect_rows(run(make_echo_client(), folder=None))
    run(make_echo_client(fail_on="hail"))
    calls.new()
    assert_rows_equal(run(make_echo_client(), retry_failed=True), expected_rows)
    retry_requests = calls.new()
    assert len(retry_requests) == 4 and all(
        "hail" in str(request) for request in retry_requests
    )


def test_grounded_reports_receive_computed_figures_and_are_held_for_unsupported_figures(
    spark, two_trials, output, calls
):
    def comparison_client(request: dict) -> dict:
        return build_chat_reply(request["messages"][-1]["content"] + " 170 of 9,876.50")

    def report_client(request: dict) -> dict:
        return build_chat_reply(
            "Yield was 4321." if "hail" in str(request) else "The rate was 170."
        )

    def run():
        models = calls.model(comparison_client), calls.model(report_client)
        return workflow.run_grounded_reports(spark, two_trials, output, *models)

    def read_table(name: str):
        return StoredTable(spark, f"{output}/{name}").read()

    expected_rows = [(1, "ok", 0), (2, "held", 1)] * 2
    assert_rows_equal(run().select("trial_id", "status", "unsupported"), expected_rows)
    prompts = [request["messages"][-1]["content"] for request in calls.new()]
    contexts = [
        json.loads(prompt)["context"] for prompt in prompts if "Final Summ" in prompt
    ]
    grounding = (
        "Facts:\nstate: MN\ncrop: Corn\narms: %d\n\nOverall: Unknown\nOutliers: none"
    )
    assert {text[text.index("Facts:") :] for text in contexts} == {
        grounding % 0,
        grounding % 1,
    }
    assert sum('{"nitrogen_strategy":' in text for text in contexts) == 2
    assert_rows_equal(
        read_table("unsupported_figures"), [(1, 1, "9876.5"), (2, 1, "9876.5")]
    )
    assert_rows_equal(read_table("reports").select("trial_id"), [(1,)] * 2)
    assert (
        collect_rows(read_table("held"), "trial_id", "unsupported_figures")
        == [(2, ["4321"])] * 2
    )

    assert workflow.preview_rerun(spark, two_trials, output).isEmpty()
    assert_rows_equal(run().select("trial_id", "status", "unsupported"), expected_rows)
    assert calls.new() == []


def test_comparisons_are_stored_with_unsupported_figures_and_without_prompt(
    spark, two_trials, output, calls
):
    model = calls.model(lambda _: build_chat_reply("170 of 9,876.50"))
    workflow.run_grounded_reports(spark, two_trials, output, model)
    assert "prompt" not in read_all_kinds(spark, output).columns

    store = get_summary_store(spark, output, "comparison")
    legacy_df = (
        store.read().drop("unsupported_figures").selectExpr("*", "'9876.5' AS prompt")
    )
    store.write(legacy_df, store.notes())
    calls.new()
    workflow.run_grounded_reports(spark, two_trials, output, model)
    unsupported_df = StoredTable(spark, f"{output}/unsupported_figures").read()
    assert_rows_equal(unsupported_df, [(1, 1, "170"), (2, 1, "170")])
    assert calls.new() == []
