"""Tests for computing and publishing regional benchmarks and tracking their history."""

import datetime
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbrief.domain import CUT_PERCENT_FIELD, FULL_RATE_FIELD
from fieldbrief.operators.benchmarks import (
    estimate_network_coverage,
    compute_regional_benchmarks,
)
from fieldbrief.operators.findings import analyze_soil_fertility
from fieldbrief.operators.history import BenchmarkHistory
from fieldbrief.plans import benchmarks
from fieldbrief.plans.sql import sql_for
from fieldbrief.sources.folders import read_cohort_folders
from fieldbrief.sources.tables import TrialData
from tests.builders import build_dataframe, plot, record, trial
from tests.compare import assert_rows_equal, collect_rows, run_sql, utc_datetime


def test_exported_benchmark_json_includes_null_fields(spark, source_of):
    plots = [
        plot(1, **{FULL_RATE_FIELD: n, CUT_PERCENT_FIELD: -n / 10}) for n in (100, 200)
    ]
    source = source_of(plots=[*plots, plot(2, state="mn", **{FULL_RATE_FIELD: 999})])
    assert json.loads(
        benchmarks.export_cohort_benchmark(spark, source).first().benchmark_json
    ) == {
        "avg_full_rate_n_applied": 150,
        "avg_reduced_rate_n_applied": None,
        "avg_percent_of_n_reduced": -15,
    }
    (empty_cohort,) = benchmarks.export_cohort_benchmark(
        spark, source, state="XX"
    ).collect()
    assert empty_cohort.plot_rows == 0
    assert list(json.loads(empty_cohort.benchmark_json).values()) == [None] * 3


def test_publish_round_trips_any_cohort_name_and_overwrites_old_files(
    spark, source_of, output
):
    states = ["MN", "mn", "MN ", "", "..", "_x", "a/b=c", "100%20+é😀"]
    plots = [
        plot(1, state=state, **{FULL_RATE_FIELD: n}) for n, state in enumerate(states)
    ]
    published_df = benchmarks.publish_regional_benchmarks(
        spark, source_of(plots=plots), output
    )
    assert_rows_equal(
        published_df.select("avg_full_rate_n_applied", "state"), enumerate(states)
    )
    assert len(list(Path(output).rglob("page1_comparative_metrics.json"))) == len(
        states
    )

    republished_df = benchmarks.publish_regional_benchmarks(
        spark, source_of(plots=plots[:1]), output
    )
    assert collect_rows(republished_df, "state", "plot_rows") == [("MN", 1)]


def test_published_page_benchmarks_can_replace_manually_maintained_files(
    spark, source_of, output
):
    records = [record(1, 3, {"pH": 6}), record(2, 3, {"pH": " 9.0"})]
    data = TrialData(
        spark, source_of(page_records=records, trials=[trial(1), trial(2)])
    )
    benchmarks.publish_page_benchmarks(spark, data.source, output)

    files_df = read_cohort_folders(spark, f"{output}/files")
    assert json.loads(files_df.first().content) == {"Regional_Avg_pH": 7.5}
    gaps_df = analyze_soil_fertility(data.page_records, data.trials, files_df)
    assert_rows_equal(
        gaps_df.select("trial_id", "largest_pct_gap"), [(1, -20), (2, 20)]
    )


def test_new_reading_column_becomes_a_metric():
    plots_df = build_dataframe("plots", [plot(1)]).withColumn(
        "reading__it's zinc.ppm", F.lit(22.0)
    )
    assert collect_rows(
        compute_regional_benchmarks(plots_df), "metric", "plot_mean"
    ) == [("it's zinc.ppm", 22.0)]


def test_monthly_merge_is_idempotent_and_rejects_late_or_changed_months(spark, output):
    def build_monthly_plots(month: int, grain: float):
        return build_dataframe(
            "plots",
            [plot(1, grain=grain, plot__loaded_at=utc_datetime(2024, month, 1))],
        )

    september = datetime.date(2024, 9, 1)
    november = datetime.date(2024, 11, 1)
    assert BenchmarkHistory(spark, output).merge(build_monthly_plots(9, 100)) == [
        september
    ]
    history = BenchmarkHistory(spark, output)
    assert history.merge(build_monthly_plots(11, 200)) == [november]
    assert history.merge(build_monthly_plots(11, 200)) == []
    assert collect_rows(history.as_of(september), "readings", "plot_mean") == [
        (1, 100.0)
    ]
    assert collect_rows(history.as_of(november), "readings", "plot_mean") == [
        (2, 150.0)
    ]
    with pytest.raises(ValueError, match="2024-10 after 2024-11"):
        history.merge(build_monthly_plots(10, 1))
    with pytest.raises(ValueError, match="2024-11 had 1 plots before, not 2"):
        history.merge(build_monthly_plots(11, 200).union(build_monthly_plots(11, 300)))


@pytest.mark.parametrize("network", ["large_source", "awkward_source"])
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, network
):
    source = request.getfixturevalue(network)
    readings_sql = f"""
        SELECT state, crop, metric, list(reading) FROM ({sql_for("plot_readings")})
        WHERE state IS NOT NULL AND crop IS NOT NULL GROUP BY ALL"""
    readings_by_key = {
        row[:3]: np.array(row[3]) for row in collect_rows(run_sql(readings_sql, source))
    }
    quantile_rows = collect_rows(benchmarks.approx_cohort_quantiles(spark, source))
    estimates = {row[:3]: row[3:] for row in quantile_rows}
    assert estimates.keys() == readings_by_key.keys()
    for key, (count, *quantiles) in estimates.items():
        assert count == len(readings_by_key[key])
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in readings_by_key[key]
            assert (readings_by_key[key] < value).mean() - 0.01 <= probability
            assert (readings_by_key[key] <= value).mean() + 0.01 >= probability


@pytest.mark.parametrize("network", ["large_source", "awkward_source"])
def test_coverage_approximates_exact_counts_and_ignores_duplicates(
    spark, request, network
):
    source = request.getfixturevalue(network)
    exact_counts_sql = """
        SELECT ['cohort', 'state', '', 'network'][grouping(location__state, protocol__crop) + 1],
               coalesce(location__state, 'ALL'), coalesce(protocol__crop, 'ALL'), count(*),
               count(DISTINCT plot__id), count(DISTINCT experiment__id),
               count(DISTINCT experiment__grower_full_name)
        FROM plots WHERE location__state IS NOT NULL AND protocol__crop IS NOT NULL
        GROUP BY ROLLUP (location__state, protocol__crop)"""
    exact_counts = {
        row[:4]: row[4:] for row in collect_rows(run_sql(exact_counts_sql, source))
    }
    coverage_df = benchmarks.approx_network_coverage(spark, source)
    estimates = {row[:4]: row[4:] for row in collect_rows(coverage_df)}
    assert estimates == {
        key: pytest.approx(exact_counts[key], rel=0.03) for key in exact_counts
    }

    plots_df = TrialData(spark, source).plots
    duplicated_coverage_df = estimate_network_coverage(
        plots_df.union(plots_df).repartition(7, "plot__block")
    )
    assert_rows_equal(
        duplicated_coverage_df.drop("plot_rows"),
        collect_rows(coverage_df.drop("plot_rows")),
    )
