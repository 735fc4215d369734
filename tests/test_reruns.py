"""Tests that reruns refresh all stale responses and call the model only for changed prompts."""

import json

import pytest
from pyspark.sql import functions as F

from fieldbrief.domain import FULL_RATE_FIELD, TRIAL_PAGE_KEYS
from fieldbrief.models import Model
from fieldbrief.models.stand_ins import digest_context
from fieldbrief.operators import prompts
from fieldbrief.operators.reruns import update_if_changed
from fieldbrief.operators.summaries import refresh_summaries
from fieldbrief.plans import pages, workflow
from fieldbrief.sources.store import KeyedTable, StoredTable
from tests.builders import (
    make_benchmark_file,
    make_config_files,
    build_dataframe,
    plot,
    record,
    style,
    trial,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.doubles import make_echo_client

TWO_PLACEHOLDER_TEMPLATE = "{trial_data} vs {comparative_data}"


def get_new_prompts(calls) -> list[str]:
    return sorted(request["messages"][-1]["content"] for request in calls.new())


def test_rerun_compares_only_pages_with_changed_benchmark_or_template(
    spark, source_of, output, calls
):
    base_tables = {
        "trials": [trial(1), trial(2, "IA")],
        "page_records": [
            record(n, page, {f"k{n}": page}) for n in (1, 2) for page in (3, 4, 5, 6)
        ],
    }
    original_source = source_of(
        **base_tables,
        comparison_templates=[
            *(
                {"page": page, "template": TWO_PLACEHOLDER_TEMPLATE}
                for page in (3, 4, 6)
            ),
            {"page": 5, "template": "{trial_data} alone"},
        ],
        comparative_files=[
            *(make_benchmark_file(page, {"a": 1, "b": 2}) for page in (3, 4, 5, 6)),
            *(make_benchmark_file(page, {"a": 1, "b": 2}, "IA") for page in (3, 5, 6)),
        ],
    )
    edited_source = source_of(
        **base_tables,
        comparison_templates=[
            *(
                {"page": page, "template": TWO_PLACEHOLDER_TEMPLATE, "max_words": 9}
                for page in (3, 4)
            ),
            {"page": 5, "template": "{trial_data} alone"},
            {"page": 6, "template": TWO_PLACEHOLDER_TEMPLATE, "dropped_keys": ["k2"]},
        ],
        comparative_files=[
            make_benchmark_file(3, {"a": 9}),
            make_benchmark_file(3, '{\n "b":2,\n "\\u0061":1}', "IA"),
            make_benchmark_file(4, {"new": 1}, "IA"),
            *(
                make_benchmark_file(5, {"never shown": 1}, state)
                for state in ("MN", "IA")
            ),
            *(
                make_benchmark_file(6, {"a": 1, "b": 2}, state)
                for state in ("MN", "IA")
            ),
        ],
    )
    model = calls.model(make_echo_client())
    pages.compare_pages(spark, original_source, output, model)
    assert len(calls.new()) == 7

    rerun_df = pages.compare_pages(spark, edited_source, output, model)
    assert get_new_prompts(calls) == [
        '{"k1": 3} vs {"a": 9}',
        '{"k2": 4} vs {"new": 1}',
        '{} vs {"a": 1, "b": 2}',
    ]
    not_reformatted = "trial_id != 2 OR page != 3"
    expected_df = pages.compare_pages(
        spark, edited_source, model=Model([make_echo_client()])
    )
    assert_rows_equal(
        rerun_df.filter(not_reformatted),
        collect_rows(expected_df.filter(not_reformatted)),
    )
    store = KeyedTable(spark, f"{output}/summaries", TRIAL_PAGE_KEYS)
    assert_rows_equal(
        store.read()
        .filter("run_no = 2")
        .select(*TRIAL_PAGE_KEYS, "status", "changed_inputs"),
        [
            (1, 3, "ok", "benchmark"),
            (1, 4, "no_benchmark", "benchmark"),
            (2, 4, "ok", "benchmark"),
            (2, 6, "ok", "template"),
        ],
    )
    assert collect_rows(
        StoredTable(spark, f"{output}/rejects").read(), *TRIAL_PAGE_KEYS
    ) == [(1, 4)]

    version = store.latest_version()
    pages.compare_pages(spark, edited_source, output, model)
    assert calls.new() == [] and store.latest_version() == version


def test_rerun_detects_config_file_changes_but_ignores_formatting(
    spark, source_of, output, calls
):
    records = [record(1, page, {"page": page}) for page in range(1, 7)]
    inputs = {"instructions_and_output_structure": {"input_data": {}}}
    original_configs = [
        make_config_files(page, prompt={"role": "x", **inputs}) for page in range(1, 6)
    ]
    edited_configs = [
        make_config_files(
            1, prompt=json.dumps({**inputs, "role": "x"}, indent=4), metrics={}
        ),
        make_config_files(2, prompt={"role": "y", **inputs}),
        make_config_files(3, prompt={"role": "x", **inputs}, column_metadata={}),
        make_config_files(4, prompt={"role": "x", **inputs}, metrics={"pH": 6}),
        make_config_files(5, prompt="{broken"),
        make_config_files(6),
    ]
    for configs in (original_configs, edited_configs):
        calls.new()
        source = source_of(page_records=records, config_files=sum(configs, []))
        summaries_df = pages.summarize_pages(
            spark, source, output, calls.model(make_echo_client())
        )
    assert len(calls.new()) == 4
    expected_df = pages.summarize_pages(
        spark, source, model=Model([make_echo_client()])
    )
    assert_rows_equal(
        summaries_df.filter("page > 1"), collect_rows(expected_df.filter("page > 1"))
    )


def test_deleted_records_are_dropped_from_reports_and_reuse_summaries_when_restored(
    spark, source_of, output, calls
):
    original, unchanged, revised = (
        record(1, page, {"v": n}) for n, page in enumerate([1, 3, 1])
    )
    all_records = [
        original,
        unchanged,
        revised,
        record(1, 4, {"v": 9}),
        record(2, 1, None),
    ]

    def run(records: list[dict], output_dir: str | None = output):
        configs = [file for page in (1, 3, 4) for file in make_config_files(page)]
        source = source_of(
            page_records=records, config_files=configs, report_styles=[style("a")]
        )
        return workflow.run_trial_reports(
            spark, source, output_dir, calls.model(make_echo_client())
        )

    all_rows = collect_rows(run(all_records))
    subset_rows = collect_rows(run([original, unchanged], None))
    calls.new()
    assert_rows_equal(run([original, unchanged]), subset_rows)
    assert ['{"v": 0}' in prompt for prompt in get_new_prompts(calls)] == [True]
    assert (
        StoredTable(spark, f"{output}/rejects").read().filter("trial_id = 2").isEmpty()
    )
    assert_rows_equal(run(all_records), all_rows)
    assert ['{"v": 2}' in prompt for prompt in get_new_prompts(calls)] == [True]


def test_changed_findings_are_sent_to_model(spark, output, calls):
    records_df = build_dataframe("page_records", [record(1, 3, {}), record(2, 3, {})])
    for second_gap in (2, 7):
        calls.new()
        findings_df = spark.range(1, 3).selectExpr(
            "id AS trial_id",
            "3 AS page",
            f"string(if(id = 1, 1, {second_gap})) AS findings_json",
        )
        prompt_builder = prompts.make_comparison_prompt_builder(
            build_dataframe("trials", [trial(1), trial(2)]),
            prompts.parse_benchmark_files(
                build_dataframe("comparative_files", [make_benchmark_file(3, {"a": 1})])
            ),
            build_dataframe("comparison_templates", [{"page": 3, "template": ""}]),
            findings_df,
        )
        store = KeyedTable(spark, output, TRIAL_PAGE_KEYS)
        refresh_summaries(
            records_df, store, prompt_builder, calls.model(make_echo_client())
        )
    assert get_new_prompts(calls) == [f"{prompts.FINDINGS_PREAMBLE}7"]


def test_update_if_changed_ignores_floating_point_noise(spark, output):
    def update(**means: float | None) -> dict:
        rows = (
            F.struct(F.lit(key), F.lit(mean).cast("double"))
            for key, mean in means.items()
        )
        computed_df = (
            spark.range(1).select(F.inline(F.array(*rows))).toDF("state", "mean")
        )
        return dict(collect_rows(update_if_changed(table, computed_df, ["state"])))

    table = StoredTable(spark, output)
    initial_means = update(IA=0.3, MN=170.0, NE=None)
    assert update(IA=0.1 + 0.2, MN=170.00000000000003, NE=None) == initial_means
    assert table.latest_version() == 1
    assert update(IA=0.1 + 0.2, MN=170.001, SD=1e-12) == {
        "IA": 0.3,
        "MN": 170.001,
        "SD": 1e-12,
    }


def test_workflow_picks_up_plot_and_style_changes_and_tracks_calls_per_run(
    spark, source_of, output, calls
):
    base_tables = {
        "trials": [trial(1), trial(2, "IA")],
        "page_records": [record(1, 1, {"a": 1}), record(2, 1, {"hail": 1})],
        "config_files": make_config_files(1),
        "comparison_templates": [{"page": 1, "template": "{comparative_data}"}],
    }

    def run(rate: float, style_prompt: str) -> list[tuple]:
        plots = [
            plot(1, **{FULL_RATE_FIELD: rate}),
            plot(2, state="IA", **{FULL_RATE_FIELD: 150}),
        ]
        styles = [style("plain", prompt=style_prompt), style("verdict", "comparison")]
        source = source_of(**base_tables, plots=plots, report_styles=styles)
        models = calls.model(make_echo_client(fail_on="hail")), calls.model(
            digest_context
        )
        preview_df = workflow.preview_rerun(spark, source, output)
        preview_rows = collect_rows(preview_df, "trial_id", "kind", "changed_inputs")
        workflow.run_trial_reports(spark, source, output, *models)
        return preview_rows

    assert len(run(170, "Brief.")) == 4 and len(calls.new()) == 7
    assert run(180, "Be kind.") == [(1, "comparison", "benchmark")]
    assert [
        ("180" in prompt, "Be kind." in prompt) for prompt in get_new_prompts(calls)
    ] == [
        (True, False),
        (False, True),
        (True, False),
    ]
    assert_rows_equal(
        workflow.model_calls_by_run(spark, output),
        [
            *[(1, "page", 2, 2, 1), (1, "comparison", 2, 2, 0), (1, "report", 4, 3, 0)],
            *[(2, "page", 0, 0, 0), (2, "comparison", 1, 1, 0), (2, "report", 2, 2, 0)],
        ],
    )
    columns = ["trial_id", "style", "pages_asked", "pages_failed", "report_asked"]
    assert_rows_equal(
        workflow.work_of_run(spark, output).select(columns),
        [
            *[(1, "plain", 0, 0, True), (1, "verdict", 1, 0, True)],
            *[(2, "plain", 0, 0, False), (2, "verdict", 0, 0, False)],
        ],
    )
    assert (2, "plain", 1, 1, False) in collect_rows(
        workflow.work_of_run(spark, output, 1), *columns
    )
    with pytest.raises(ValueError, match="2 finished runs"):
        workflow.work_of_run(spark, output, 3)


def test_model_revision_change_invalidates_only_that_models_responses(
    spark, source_of, output, calls
):
    source = source_of(
        trials=[trial(1)],
        page_records=[record(1, 1, {"a": 1}), record(1, 3, {"b": 2})],
        config_files=make_config_files(1),
        report_styles=[style("briefing")],
    )

    def run(page_revision: str, report_revision: str) -> int:
        page_model = Model([calls.watch(make_echo_client())], revision=page_revision)
        report_model = Model(
            [calls.watch(make_echo_client())], revision=report_revision
        )
        reports_df = workflow.run_trial_reports(
            spark, source, output, page_model, report_model
        )
        assert collect_rows(reports_df, "status") == [("ok",)]
        return len(calls.new())

    assert run("small", "small") == 2
    assert workflow.preview_rerun(spark, source, output).isEmpty()
    stale_df = workflow.preview_rerun(spark, source, output, revision="large")
    assert collect_rows(stale_df, "page", "changed_inputs") == [(1, "model")]
    assert run("large", "small") == 1
    assert run("large", "large") == 1
