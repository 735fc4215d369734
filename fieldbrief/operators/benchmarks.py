"""Regional averages computed from the plot table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import (
    COHORT_KEYS,
    CUT_BY_TREATMENT_FIELD,
    CUT_PERCENT_FIELD,
    FULL_RATE_FIELD,
    REDUCED_RATE_FIELD,
)
from fieldbrief.functions.jsontext import to_json_with_nulls
from fieldbrief.functions.numeric import finite_or_null
from fieldbrief.operators.readings import (
    filter_arm_rows,
    filter_cohort_rows,
    aggregate_per_metric,
)
from fieldbrief.operators.regimes import Regimes

# Maps each key of a nitrogen benchmark file to the plot column that it averages.
NITROGEN_MEANS = {
    "avg_full_rate_n_applied": FULL_RATE_FIELD,
    "avg_reduced_rate_n_applied": REDUCED_RATE_FIELD,
    "avg_percent_of_n_reduced": CUT_PERCENT_FIELD,
}

# Placeholder for the state or crop in rollup rows.
ALL = "ALL"


def filter_cohort(plots_df: DataFrame, state: str, crop: str) -> DataFrame:
    """Return the plot rows that exactly match the given state and crop."""
    return plots_df.filter(
        (F.col("location__state") == state) & (F.col("protocol__crop") == crop)
    )


def compute_nitrogen_averages(
    plots_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``plot_rows`` and the three nitrogen means per group, or overall if ungrouped.

    Every row counts, so trials are weighted by their number of plot rows. A NaN input makes the
    mean null instead of being silently skipped.
    """
    means = (
        finite_or_null(F.avg(field)).alias(name)
        for name, field in NITROGEN_MEANS.items()
    )
    return plots_df.groupBy(*group_cols).agg(F.count("*").alias("plot_rows"), *means)


def nitrogen_benchmarks(plots_df: DataFrame) -> DataFrame:
    """Apply :func:`compute_nitrogen_averages` to each cohort."""
    return compute_nitrogen_averages(filter_cohort_rows(plots_df), COHORT_KEYS)


def nitrogen_means_to_json() -> Column:
    """Serialize the three nitrogen means as the JSON object used in comparison prompts."""
    return to_json_with_nulls(F.struct(*NITROGEN_MEANS))


def compute_regional_benchmarks(plots_df: DataFrame) -> DataFrame:
    """Compute the plot mean, trial mean and mean of trial maxima per cohort and metric."""
    return _compute_plot_and_trial_means(filter_cohort_rows(plots_df), COHORT_KEYS)


def compute_regional_arm_benchmarks(plots_df: DataFrame, regimes: Regimes) -> DataFrame:
    """Compute plot- and trial-weighted means per cohort, product, regime and metric."""
    arm_rows_df = filter_arm_rows(filter_cohort_rows(plots_df), regimes)
    return _compute_plot_and_trial_means(
        arm_rows_df, [*COHORT_KEYS, "product", "regime"]
    ).drop("mean_of_maxima")


def _compute_plot_and_trial_means(
    plots_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    trial_stats_df = aggregate_per_metric(
        plots_df, [*group_cols, "trial_id"], total="sum({})", highest="max({})"
    )
    return trial_stats_df.groupBy(*group_cols, "metric").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("trials"),
        (F.sum("total") / F.sum("readings")).alias("plot_mean"),
        F.avg(F.col("total") / F.col("readings")).alias("trial_mean"),
        F.avg("highest").alias("mean_of_maxima"),
    )


def compute_treatment_reduction_averages(plots_df: DataFrame) -> DataFrame:
    """Compute the mean nitrogen difference per cohort and key of the plot table's treatment map."""
    entries_df = filter_cohort_rows(plots_df).select(
        *COHORT_KEYS, F.explode(CUT_BY_TREATMENT_FIELD).alias("treatment", "n_diff")
    )
    n_diff = finite_or_null("n_diff")
    return entries_df.groupBy(*COHORT_KEYS, "treatment").agg(
        F.count(n_diff).alias("entries"), F.avg(n_diff).alias("mean_n_diff")
    )


def compute_cohort_quantiles(plots_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p10, p50 and p90 per cohort and metric, with relative rank error ``1 / accuracy``."""
    quantiles_sql = f"percentile_approx({{}}, array(0.1, 0.5, 0.9), {accuracy:d})"
    return aggregate_per_metric(
        filter_cohort_rows(plots_df), COHORT_KEYS, quantiles=quantiles_sql
    ).selectExpr(
        *COHORT_KEYS,
        "metric",
        "readings",
        "quantiles[0] AS p10",
        "quantiles[1] AS p50",
        "quantiles[2] AS p90",
    )


def estimate_network_coverage(plots_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct plots, trials and growers per cohort, per state and overall.

    Sketches are built once per cohort and merged in a rollup. A theta sketch keeps the smallest
    hashes, so row order and duplicates do not affect its estimate. It is exact up to
    ``2 ** sketch_bits`` values and has a standard error of 0.8% beyond that, at the default size.
    """
    distinct_cols = {"plots": "plot_id", "trials": "trial_id", "growers": "grower"}

    def build_sketch(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.theta_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), sketch_bits
        )

    def estimate_distinct(col_name: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(col_name, sketch_bits)).alias(
            col_name
        )

    sketches = (
        build_sketch(source_col).alias(name)
        for name, source_col in distinct_cols.items()
    )
    cohorts_df = (
        filter_cohort_rows(plots_df)
        .groupBy(COHORT_KEYS)
        .agg(F.count("*").alias("rows"), *sketches)
    )
    rollup_df = cohorts_df.rollup(COHORT_KEYS).agg(
        F.expr("decode(grouping_id(), 0, 'cohort', 1, 'state', 'network')").alias(
            "scope"
        ),
        F.sum("rows").alias("plot_rows"),
        *map(estimate_distinct, distinct_cols),
    )
    return rollup_df.fillna(ALL, COHORT_KEYS).select(
        "scope", *COHORT_KEYS, "plot_rows", *distinct_cols
    )
