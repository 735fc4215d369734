"""Jobs that compare each trial with regional benchmarks and agronomic thresholds."""

from pyspark.sql import DataFrame, SparkSession

from fieldbrief.operators import briefing, peers, thresholds
from fieldbrief.operators.readings import compute_cohort_trial_means, trial_means
from fieldbrief.sources.tables import Source, TrialData


def reduction_strategy(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each trial's nitrogen reduction relative to its region, with the gap in lb/ac."""
    data = TrialData(spark, source)
    return peers.classify_reduction_strategy(data.trials, data.plots)


def gap_vs_benchmark(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trial's gap from the regional average for every metric."""
    data = TrialData(spark, source)
    return peers.compute_benchmark_gaps(
        compute_cohort_trial_means(data.plots, data.trials)
    )


def largest_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """Find the metric on which each trial deviates most from its region."""
    return peers.find_largest_deviation(gap_vs_benchmark(spark, source))


def leave_one_out_benchmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute leave-one-out benchmarks, so a large trial doesn't bias its own comparison."""
    data = TrialData(spark, source)
    return peers.compare_leave_one_out(
        compute_cohort_trial_means(data.plots, data.trials)
    )


def peer_position(
    spark: SparkSession, source: Source, band_pct: float = 5.0
) -> DataFrame:
    """Classify each trial as above, in line with or below its regional peers."""
    data = TrialData(spark, source)
    means = compute_cohort_trial_means(data.plots, data.trials, peers.POSITION_METRICS)
    return peers.classify_peer_position(means, band_pct)


def peer_outliers(
    spark: SparkSession, source: Source, z_limit: float = 2.0
) -> DataFrame:
    """Flag the trials whose results are z-score outliers for their state and crop."""
    data = TrialData(spark, source)
    return peers.peer_outliers(
        compute_cohort_trial_means(data.plots, data.trials), z_limit
    )


def classify_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each trial's tissue and soil levels as deficient, sufficient or high."""
    data = TrialData(spark, source)
    return thresholds.classify_thresholds(trial_means(data.plots), data.metric_catalog)


def limiting_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Find each trial's nutrient or stand count furthest below its sufficiency band or target."""
    data = TrialData(spark, source)
    return thresholds.limiting_factor(
        trial_means(data.plots), data.metric_catalog, data.trials
    )


def trial_fact_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per trial with location, nitrogen reduction, yields, stand, tissue and soil."""
    data = TrialData(spark, source)
    return briefing.build_trial_fact_sheet(
        data.trials, data.plots, data.page_records, data.regimes
    )
