"""Tests for query plan properties that are critical to performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.cli import discover_jobs
from fieldbrief.operators import summaries, texts
from fieldbrief.operators.skew import broadcast_if_small, join_groups, number_rows
from fieldbrief.plans import (
    benchmarks,
    completions,
    findings,
    pages,
    standings,
    treatments,
)
from fieldbrief.plans.sql import sql_for
from fieldbrief.sources.store import KeyedTable
from fieldbrief.sources.tables import TrialData
from tests.builders import (
    make_benchmark_file,
    make_config_files,
    build_dataframe,
    record,
    make_saved_file,
    trial,
)
from tests.compare import assert_matches_sql, collect_rows

ARITHMETIC_JOBS = [
    job
    for job in discover_jobs().values()
    if job.__module__.rpartition(".")[2]
    in ("treatments", "standings", "records", "findings")
]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("job", ARITHMETIC_JOBS, ids=lambda job: job.__name__)
def test_arithmetic_jobs_stay_distributed_and_in_jvm(
    spark, typical_source, as_if_large, job
):
    plan = get_physical_plan(job(spark, typical_source))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan
    )


def test_predicate_pushdown_and_column_pruning(spark, typical_source, as_if_large):
    cohort_plan = get_physical_plan(
        benchmarks.export_cohort_benchmark(spark, typical_source)
    )
    assert "EqualTo(location__state,MN), EqualTo(protocol__crop,Corn)" in cohort_plan
    assert "reading__" not in cohort_plan

    stand_plan = get_physical_plan(treatments.gap_vs_target(spark, typical_source))
    assert set(re.findall(r"reading__\w+", stand_plan)) == {"reading__stand"}
    assert "EqualTo(page,3)" in get_physical_plan(
        findings.soil_fertility_findings(spark, typical_source)
    )
    stale_plan = get_physical_plan(pages.stale_summaries(spark, typical_source))
    assert "record_json" not in stale_plan and "content" not in stale_plan


@pytest.mark.parametrize(
    "job",
    [
        standings.gap_vs_benchmark,
        standings.largest_deviation,
        standings.leave_one_out_benchmarks,
        standings.peer_outliers,
        standings.peer_position,
    ],
    ids=lambda job: job.__name__,
)
def test_trial_and_regional_metrics_share_one_scan(
    spark, typical_source, as_if_large, job
):
    result_df = job(spark, typical_source)
    result_df.collect()
    assert get_physical_plan(result_df).count("plots.parquet") == 1


def test_prompt_jobs_shuffle_and_parse_records_once(spark, typical_source, as_if_large):
    for job in (pages.build_page_prompts, pages.build_comparison_prompts):
        plan = get_physical_plan(job(spark, typical_source))
        assert plan.count("from_json(ArrayType") == 1
        assert not re.search(r"hashpartitioning\(trial_id#\w+, \d+\)", plan)


@pytest.mark.parametrize(
    "job, exchanges",
    [
        (treatments.delta_vs_control, 3),
        (treatments.matched_control_verdict, 3),
        (treatments.best_treatment, 3),
        (treatments.nutrient_totals, 3),
        (completions.extract_completions, 1),
        (completions.preview_reports, 1),
    ],
)
def test_exploded_metrics_and_raw_responses_are_not_shuffled(
    spark, typical_source, as_if_large, job, exchanges
):
    plan = get_physical_plan(job(spark, typical_source))
    assert plan.count("Exchange hashpartitioning") == exchanges
    assert not re.search(
        r"(?s)Exchange hashpartitioning.*Generate inline\(metrics", plan
    )
    assert not re.search(r"hashpartitioning\(.*body#", plan)


def test_large_input_is_shuffled_once_before_model_calls(
    spark, source_of, as_if_large, monkeypatch
):
    plans, original_merge = [], KeyedTable.merge

    def merge_spy(table: KeyedTable, changes: DataFrame, notes: dict) -> DataFrame:
        plans.append(get_physical_plan(changes))
        return original_merge(table, changes, notes)

    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    source = source_of(page_records=[record(n, 1, {"a": n}) for n in range(5_000)])
    assert pages.summarize_pages(spark, source).count() == 5_000
    assert (
        len(re.findall(r"Exchange (RoundRobin|hashpartitioning\(trial_id)", plans[0]))
        == 1
    )


def test_rerun_parses_records_once_for_change_detection(
    spark, source_of, output, monkeypatch
):
    source = source_of(
        trials=[trial(1)],
        page_records=[record(1, 3, {"a": 1, "b": 2})],
        comparison_templates=[
            {"page": 3, "template": "{trial_data}", "dropped_keys": ["a"]}
        ],
        comparative_files=[make_benchmark_file(3, {"a": 1})],
    )
    plans, materialized = [], summaries.materialized

    def materialized_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialized(df)

    pages.compare_pages(spark, source, output)
    monkeypatch.setattr(summaries, "materialized", materialized_spy)
    revised_df = build_dataframe("page_records", [record(1, 3, {"a": 1, "b": 3})])
    pages.compare_pages(
        spark, {"*": source, "page_records": materialized(revised_df)}, output
    )
    assert "".join(plans).count("from_json(ArrayType") == 1


def test_rerun_reads_records_only_for_edited_pages(
    spark, source_of, output, monkeypatch
):
    records = [record(1, page, {"a": 1}) for page in (3, 4)]
    plans, materialized = [], summaries.materialized

    def materialized_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialized(df)

    pages.summarize_pages(spark, source_of(page_records=records), output)
    monkeypatch.setattr(summaries, "materialized", materialized_spy)
    edited_source = source_of(page_records=records, config_files=make_config_files(3))
    rerun_df = pages.summarize_pages(spark, edited_source, output)
    assert sorted(collect_rows(rerun_df, "page", "status")) == [
        (3, "ok"),
        (4, "bad_config"),
    ]
    assert re.search(r"page#\d+ = 3\).*\n.*Relation .*record_json", plans[-1])


def test_drop_orphaned_pages_skips_join_unless_records_were_deleted(spark):
    stored_df = spark.range(3).selectExpr(
        "id AS trial_id", "1 AS page", "'text' AS summary"
    )
    records_df = build_dataframe(
        "page_records", [record(n, 1, {}) for n in (0, 1, 1, 2)]
    )
    assert "Join" not in get_physical_plan(
        summaries.drop_orphaned_pages(stored_df, records_df)
    )
    remaining_df = summaries.drop_orphaned_pages(
        stored_df, records_df.where("trial_id > 0")
    )
    assert sorted(collect_rows(remaining_df)) == [(1, 1, "text"), (2, 1, "text")]


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(4_000).selectExpr(
        "id AS trial_id", "if(id < 0, 'IA', 'MN') AS state"
    )
    joined_df = join_groups(skewed_df, skewed_df.groupBy("state").count(), ["state"])
    sizes = collect_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("count").alias("n")), "n"
    )
    assert sum(size for (size,) in sizes) == 4_000 and max(sizes) < (2_500,)


def test_lookup_is_broadcast_only_within_size_limit(spark, typical_source, as_if_large):
    data = TrialData(spark, typical_source)

    def get_join_plan(max_bytes: int) -> str:
        lookup_df = broadcast_if_small(data.comparison_templates, max_bytes)
        return get_physical_plan(data.page_records.join(lookup_df, "page"))

    assert "BroadcastHashJoin" in get_join_plan(
        1_000_000
    ) and "Broadcast" not in get_join_plan(10)


def test_number_rows_splits_skewed_group_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3_000).selectExpr(
        "if(id < 2000, 0, id) AS folder", "-id AS place"
    )
    split_df = number_rows(
        skewed_df, ["folder"], ["place"], "number", split_groups=True
    )
    unsplit_df = number_rows(
        skewed_df, ["folder"], ["place"], "number", split_groups=False
    )
    assert sorted(collect_rows(split_df)) == sorted(collect_rows(unsplit_df))
    assert (
        split_df.where("folder = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_skew_handling_preserves_page_order_and_deduplication(
    spark, awkward_source, as_if_large
):
    files_df = TrialData(spark, awkward_source).summary_files
    ordered_df = texts.order_pages(files_df, max_group_rows=1)
    assert_matches_sql(
        ordered_df, sql_for("order_pages"), awkward_source, ["content", "modified_at"]
    )
    statements_df = texts.dedupe_statements(
        texts.extract_saved_texts(files_df), max_group_rows=1
    )
    assert_matches_sql(statements_df, sql_for("dedupe_statements"), awkward_source)
