"""Tests that rendered prompts contain exactly their template and inputs."""

import json
import string

import pytest

from fieldbrief.operators.configs import page_configs
from fieldbrief.operators.prompts import FINDINGS_PREAMBLE
from fieldbrief.plans import pages
from fieldbrief.sources.tables import TrialData
from tests.builders import (
    make_benchmark_file,
    make_config_files,
    build_dataframe,
    record,
    trial,
)
from tests.compare import collect_rows

parametrize_networks = pytest.mark.parametrize(
    "network", ["typical_source", "awkward_source"]
)


def to_canonical_json(value: object) -> str:
    """Serialize so that comparisons ignore key order but distinguish ``1``, ``1.0`` and ``true``."""
    return json.dumps(value, sort_keys=True)


def test_invalid_config_file_fails_only_its_own_page():
    files_per_page = [
        make_config_files(1),
        make_config_files(2, prompt=None, metrics="{"),
        make_config_files(3, metrics=""),
        make_config_files(4, metrics="{", metrics_threshold={"a": 1, "b": 2}),
        make_config_files(5, prompt={}),
        make_config_files(6, prompt={"instructions_and_output_structure": []}),
    ]
    configs_df = page_configs(
        build_dataframe("config_files", sum(files_per_page, []))
    ).orderBy("page")
    assert collect_rows(configs_df, "status", "metadata_columns", "threshold_keys") == [
        ("ok", 1, 0),
        ("missing_file", None, None),
        ("bad_json", None, None),
        ("ok", 1, 2),
        ("empty_prompt", None, None),
        ("no_input_data", None, None),
    ]


@parametrize_networks
def test_page_prompt_matches_template_populated_with_inputs(spark, request, network):
    data = TrialData(spark, request.getfixturevalue(network))
    files = dict(collect_rows(data.config_files))
    records = dict(collect_rows(data.page_records, "record_id", "record_json"))
    for row in pages.summarize_pages(spark, data.source).collect():
        if row.status != "ok":
            assert row.prompt is None
            continue
        prefix = f"page{row.page}/page{row.page}_"
        expected = json.loads(files[prefix + "prompt.json"])
        inputs = expected["instructions_and_output_structure"]["input_data"]
        inputs["page_data"] = json.loads(records[row.record_id])
        metadata = json.loads(files[prefix + "column_metadata.json"])
        inputs["column_metadata"] = metadata.get("column_metadata", [])
        thresholds = files.get(
            prefix + "metrics_threshold.json", files.get(prefix + "metrics.json")
        )
        if json.loads(thresholds or "{}"):
            inputs["key_metrics_threshold_info"] = json.loads(thresholds)
        assert to_canonical_json(json.loads(row.prompt)) == to_canonical_json(expected)


@parametrize_networks
def test_comparison_prompt_parses_back_into_template_and_inputs(
    spark, request, network
):
    data = TrialData(spark, request.getfixturevalue(network))
    templates = {row.page: row for row in data.comparison_templates.collect()}
    files = {row[:3]: row[3] for row in collect_rows(data.comparative_files)}
    cohorts = {
        row[0]: row[1:]
        for row in collect_rows(data.trials, "trial_id", "state", "crop")
    }
    records = dict(collect_rows(data.page_records, "record_id", "record_json"))
    comparisons = pages.compare_pages(spark, data.source).collect()
    assert {row.status == "ok" for row in comparisons} == {True, False}
    for row in comparisons:
        if row.status != "ok":
            assert row.prompt is None
            continue
        template, fields = templates[row.page], json.loads(records[row.record_id])
        benchmark_json = files[
            *cohorts[row.trial_id], f"page{row.page}_comparative_metrics.json"
        ]
        projected_fields = {
            key: fields[key] for key in fields.keys() - (template.dropped_keys or ())
        }
        expected_inputs = {
            "trial_data": projected_fields,
            "comparative_data": json.loads(benchmark_json),
        }
        remaining = row.prompt
        for literal, placeholder, _, _ in string.Formatter().parse(template.template):
            assert remaining.startswith(literal)
            remaining = remaining[len(literal) :]
            if placeholder:
                inserted, end = json.JSONDecoder().raw_decode(remaining)
                assert to_canonical_json(inserted) == to_canonical_json(
                    expected_inputs[placeholder]
                )
                remaining = remaining[end:]
        assert remaining == ""


@pytest.fixture
def one_page(source_of) -> str:
    """Build a source with one trial whose tissue page can be both summarized and compared."""
    template = {
        "page": 4,
        "template": "{trial_data}",
        "dropped_keys": ["Lab", "Grower"],
    }
    return source_of(
        page_records=[record(1, 4, '{"N%": 4.40, "Lab": "x"}'), record(1, 2, {})],
        trials=[trial(1)],
        config_files=make_config_files(4),
        comparative_files=[make_benchmark_file(4, {"Regional_Avg_N%": 4})],
        comparison_templates=[template],
        metric_catalog=[{"metric": "tissue_n", "direction": 1, "lo": 3.5, "hi": 4.2}],
    )


def test_withheld_keys_are_listed(spark, one_page):
    projected_df = pages.project_page_fields(spark, one_page).orderBy("page")
    assert collect_rows(projected_df, "trial_json", "withheld_keys") == [
        ("{}", ""),
        ('{"N%": 4.40}', "Lab"),
    ]


def test_chat_requests_are_built_only_for_pages_with_a_prompt(spark, one_page):
    rows = pages.build_chat_requests(spark, one_page).collect()
    requests = {(row.kind, row.page): row.request_json for row in rows}
    assert requests["page", 2] is None and requests["comparison", 2] is None
    assert '"N%": 4.40' in json.loads(requests["page", 4])["messages"][0]["content"]
    message = {"role": "user", "content": '{"N%": 4.40}'}
    assert json.loads(requests["comparison", 4]) == {"messages": [message]}


def test_findings_are_appended_to_comparison_prompt(spark, one_page):
    prompts = dict(
        collect_rows(
            pages.compare_pages_with_findings(spark, one_page), "page", "prompt"
        )
    )
    assert prompts[2] is None
    base_prompt, _, findings_json = prompts[4].partition(FINDINGS_PREAMBLE)
    assert base_prompt == '{"N%": 4.40}'
    assert json.loads(findings_json)["tissue"] == [
        {
            "nutrient": "N",
            "tissue_pct": 4.4,
            "band": "high",
            "regional_mean": 4.4,
            "pct_gap": 0,
        }
    ]
