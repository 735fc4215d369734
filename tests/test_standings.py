"""Tests comparing trials to regional benchmarks and agronomic bands, with hand-checkable values."""

from fieldbrief.domain import CUT_PERCENT_FIELD
from fieldbrief.plans import standings
from tests.builders import plot, trial
from tests.compare import assert_rows_equal, collect_rows


def test_regional_reduction_percent_is_applied_to_trial_full_rate(spark, source_of):
    rates = {1: (170, 130), 2: (200, 160), 3: (100, 90), 4: (0, 0)}
    trials = [
        trial(n, full_rate=full, reduced_rate=reduced)
        for n, (full, reduced) in rates.items()
    ]
    plots = [plot(9, **{CUT_PERCENT_FIELD: percent}) for percent in (-10, -30)]
    strategy_df = standings.reduction_strategy(
        spark, source_of(trials=trials, plots=plots)
    )
    assert_rows_equal(
        strategy_df.select("trial_id", "extra_cut", "stance"),
        [(1, 6, "aggressive"), (2, 0, "equal"), (3, -10, "conservative")],
    )


def test_sufficiency_bounds_are_inclusive(spark, source_of):
    bands = {"n": (3.5, 4.2), "p": (0.3, 0.5), "k": (1.75, 2.5), "s": (0.18, 0.29)}
    catalog = [
        {"metric": f"tissue_{name}", "direction": 1, "lo": lo, "hi": hi}
        for name, (lo, hi) in bands.items()
    ]
    plots = [
        plot(1, tissue_n=4.4, tissue_p=0.3, tissue_k=1.47, tissue_s=0.29, stand=31_000)
    ]
    source = source_of(
        plots=plots, metric_catalog=catalog, trials=[trial(1, target_stand=35_500)]
    )
    assert dict(
        collect_rows(standings.classify_thresholds(spark, source), "metric", "band")
    ) == {
        "tissue_n": "high",
        "tissue_p": "sufficient",
        "tissue_k": "deficient",
        "tissue_s": "sufficient",
        "stand": "unrated",
    }
    assert_rows_equal(
        standings.limiting_factor(spark, source), [(1, "tissue_k", 1.47, 1.75, 16, 2)]
    )


def test_single_trial_cohort_has_zero_benchmark_gap(spark, source_of):
    plots = [plot(1, grain=value) for value in (0.1, 0.2, 0.7)]
    gaps_df = standings.gap_vs_benchmark(
        spark, source_of(plots=plots, trials=[trial(1)])
    )
    assert collect_rows(gaps_df, "gap", "side") == [(0.0, "equal")]


def test_leave_one_out_mean_is_unaffected_by_own_extreme_outlier(spark, source_of):
    plots = [plot(1, grain=1e300), plot(2, grain=200.25), plot(3, grain=100.5)]
    source = source_of(plots=plots, trials=map(trial, (1, 2, 3)))
    outlier_trial_df = standings.leave_one_out_benchmarks(spark, source).filter(
        "trial_id = 1"
    )
    assert collect_rows(outlier_trial_df, "peer_trials", "peer_mean") == [(2, 150.375)]


def test_score_on_band_boundary_is_classified_in_line(spark, source_of):
    plots = [plot(n, grain=grain) for n, grain in enumerate((105, 95, 106, 94))]
    positions_df = standings.peer_position(
        spark, source_of(plots=plots, trials=map(trial, range(4)))
    )
    expected = ["In Line", "In Line", "Above Average", "Below Average"]
    assert_rows_equal(positions_df.select("trial_id", "overall"), enumerate(expected))
