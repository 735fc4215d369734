"""Tests for within-trial treatment comparisons, using values that can be verified by hand."""

import math

from fieldbrief.plans import treatments
from tests.builders import make_application, plot, trial
from tests.compare import assert_rows_equal, collect_rows

ARMS = [
    (product, regime) for product in ("NTC", "A", "B") for regime in ("full", "reduced")
]
STAND_COUNTS = [30889, 31264, 30952, 30451, 31139, 31202]


def test_delta_is_negative_for_reduced_rate_and_zero_for_control(spark, source_of):
    plots = [
        plot(1, "NTC", "full", n_rate=170),
        plot(1, "NTC", "reduced", n_rate=130),
        plot(2, "NTC", "full", n_rate=0),
        plot(3, "ntc", "full", n_rate=5),
    ]
    deltas_df = treatments.delta_vs_control(spark, source_of(plots=plots))
    assert_rows_equal(
        deltas_df.select("trial_id", "diff", "pct_diff"),
        [(1, 0, 0), (1, -40, -4000 / 170), (2, 0, None), (3, None, None)],
    )


def test_duplicates_and_unequal_plot_counts_do_not_bias_site_mean(spark, source_of):
    duplicate_plot = plot(1, "A", grain=100)
    plots = [duplicate_plot] * 5 + [
        plot(1, grain=value) for value in (190, 200, 210, math.nan)
    ]
    means_df = treatments.site_means(spark, source_of(plots=plots))
    assert_rows_equal(means_df, [(1, "yield", 2, 4, 150, 175)])


def test_uniform_stand_below_target_is_flagged_as_field_wide(spark, source_of):
    plots = [plot(1, *arm, stand=stand) for arm, stand in zip(ARMS, STAND_COUNTS)]
    source = source_of(plots=plots, trials=[trial(1, target_stand=35_500)])
    mean_stand = sum(STAND_COUNTS) / 6

    spread_df = treatments.within_trial_spread(spark, source)
    assert_rows_equal(
        spread_df.select("spread", "spread_pct", "is_uniform"),
        [(813, 81_300 / mean_stand, True)],
    )
    gaps_df = treatments.gap_vs_target(spark, source).select(
        "trial_pct_gap", "field_wide"
    )
    assert_rows_equal(gaps_df, [(100 * (mean_stand / 35_500 - 1), True)] * 6)


def test_products_are_compared_with_control_in_same_regime(spark, source_of):
    plots = [
        plot(1, "NTC", "full", grain=275, moisture=27.1),
        plot(1, "NTC", "reduced", grain=275, moisture=26.9),
        plot(1, "A", "reduced", grain=274, moisture=26.6),
        plot(2, "NTC", "full", grain=200),
        plot(2, "A", "reduced", grain=190),
    ]
    catalog = [
        {"metric": "yield", "direction": 1},
        {"metric": "moisture", "direction": -1},
    ]
    source = source_of(plots=plots, metric_catalog=catalog)
    assert_rows_equal(
        treatments.matched_control_verdict(spark, source).select(
            "metric", "margin", "verdict"
        ),
        [
            ("yield", -1, "worse"),
            ("moisture", -0.3, "better"),
            ("yield", None, "no_control"),
        ],
    )
    best_df = treatments.best_treatment(spark, source).filter(
        "trial_id = 1 AND metric = 'yield'"
    )
    assert_rows_equal(
        best_df.select("regime", "arms", "leaders"), [("full", 3, 2), ("reduced", 3, 2)]
    )


def test_nitrogen_reduction_is_attributed_to_single_fertilizer(spark, source_of):
    applications = [
        make_application(1, "NTC", regime, fertilizer, nutrient, rate, timing)
        for regime, ammonia_rate in (("full", 90), ("reduced", 50))
        for fertilizer, nutrient, rate, timing in (
            ("Ammonia", "N", ammonia_rate - 20, "Spring"),
            ("Ammonia", "N", 20, "Fall"),
            ("Urea", "N", 46, "Summer"),
            (None, "N", 34, None),
            ("DAP", "P", 86, "Fall"),
        )
    ]
    source = source_of(fertilizer_applications=applications + applications[:3])
    assert_rows_equal(
        treatments.nutrient_totals(spark, source).drop("trial_id", "product", "regime"),
        [(total, 86, 0, 0, "Ammonia", "Fall,Spring") for total in (170, 130)],
    )
    assert_rows_equal(
        treatments.reduced_inputs(spark, source),
        [(1, "Ammonia", 90, 50, -40, True), (1, "Urea", 46, 46, 0, False)],
    )
    assert_rows_equal(
        treatments.baseline_uniformity(spark, source), [(1, 2, True, True, True, True)]
    )


def test_significance_threshold_matches_critical_t_value(spark, source_of):
    # Three plots per group with variance 1 give 4 degrees of freedom, so |t| must exceed 2.7764.
    yield_offsets = {
        "NTC": 0,
        "under": 2.776 * math.sqrt(2 / 3),
        "over": -2.777 * math.sqrt(2 / 3),
    }
    plots = [
        plot(1, name, grain=200 + yield_offsets[name] + d)
        for name in yield_offsets
        for d in (-1, 0, 1)
    ]
    plots += [
        plot(2, name, grain=len(name))
        for name in ("NTC", "NTC", "flat", "flat", "alone")
    ]
    result_df = treatments.yield_significance(spark, source_of(plots=plots))
    significance_by_product = dict(collect_rows(result_df, "product", "is_significant"))
    assert significance_by_product == {"under": False, "over": True, "flat": None}
