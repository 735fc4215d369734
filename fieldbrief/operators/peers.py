"""Compare each trial with the trials in its region.

``trial_means`` is the output of :func:`fieldbrief.operators.readings.compute_cohort_trial_means`.
Regional statistics are aggregated and joined back instead of computed with window functions because
the data is skewed: one region can hold a third of all trials.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import COHORT_KEYS, COHORT_METRIC_KEYS, CUT_PERCENT_FIELD
from fieldbrief.functions.agronomy import classify_nitrogen_cut, extra_cut
from fieldbrief.functions.numeric import (
    label_by_sign,
    snap_to_zero,
    difference_with_tolerance,
    finite_or_null,
    leader,
    percent_difference,
)
from fieldbrief.operators.readings import filter_cohort_rows
from fieldbrief.operators.skew import join_groups

POSITION_METRICS = ["yield", "n_rate", "soil_nitrate"]


def classify_reduction_strategy(trials: DataFrame, plots: DataFrame) -> DataFrame:
    """Classify each trial's nitrogen reduction against its region's, with the difference in lb/ac."""
    regional_stats = (
        filter_cohort_rows(plots)
        .groupBy(COHORT_KEYS)
        .agg(F.avg(finite_or_null(CUT_PERCENT_FIELD)).alias("regional_pct"))
        .filter("regional_pct IS NOT NULL")
    )
    valid_trials = trials.filter(
        (finite_or_null("full_rate") > 0) & finite_or_null("reduced_rate").isNotNull()
    )
    reductions = join_groups(valid_trials, regional_stats, COHORT_KEYS).select(
        "trial_id",
        *COHORT_KEYS,
        percent_difference("reduced_rate", "full_rate").alias("trial_pct"),
        "regional_pct",
        extra_cut("full_rate", "reduced_rate", "regional_pct").alias("extra_cut"),
    )
    return reductions.withColumn("stance", classify_nitrogen_cut("extra_cut"))


def compute_benchmark_gaps(trial_means: DataFrame) -> DataFrame:
    """Compare each trial's mean with the mean of all readings in its region."""
    regional_stats = trial_means.groupBy(COHORT_METRIC_KEYS).agg(
        F.count("*").alias("cohort_trials"),
        (F.sum("total") / F.sum("readings")).alias("regional_mean"),
    )
    gaps = join_groups(trial_means, regional_stats, COHORT_METRIC_KEYS).select(
        "trial_id",
        "metric",
        *COHORT_KEYS,
        "cohort_trials",
        "trial_mean",
        "regional_mean",
        difference_with_tolerance("trial_mean", "regional_mean").alias("gap"),
        percent_difference("trial_mean", "regional_mean").alias("pct_gap"),
    )
    return gaps.withColumn(
        "side", label_by_sign("gap", negative="below", zero="equal", positive="above")
    )


def find_largest_deviation(gaps: DataFrame) -> DataFrame:
    """Return each trial's metric with the largest absolute percent deviation from its region."""
    gap = F.expr(
        "struct(metric, trial_mean, regional_mean, pct_gap, abs(pct_gap) AS size)"
    )
    return (
        gaps.filter("pct_gap IS NOT NULL")
        .groupBy("trial_id")
        .agg(leader(F.collect_list(gap), "size").alias("largest"))
        .select("trial_id", "largest.*")
        .drop("size")
    )


def compare_leave_one_out(trial_means: DataFrame) -> DataFrame:
    """Compare each trial's mean with the mean reading of the other trials in its region.

    The peer total is the regional total minus the trial's own. A single extreme reading would cause
    catastrophic cancellation in that subtraction, so the regional total is kept as partial sums
    bucketed by order of magnitude, and each trial is subtracted only from its own bucket.
    """
    magnitude = F.floor(F.log1p(F.abs("total")) / 10)
    partial_sums = trial_means.groupBy(
        *COHORT_METRIC_KEYS, magnitude.alias("magnitude")
    ).agg(
        F.count("*").alias("trials"),
        F.sum("readings").alias("readings"),
        F.sum("total").alias("sum"),
    )
    regional_stats = partial_sums.groupBy(COHORT_METRIC_KEYS).agg(
        (F.sum("trials") - 1).alias("peer_trials"),
        F.sum("readings").alias("cohort_readings"),
        F.collect_list(F.struct("magnitude", "sum")).alias("parts"),
    )

    def add_peer_sum(acc: Column, bucket: Column) -> Column:
        trial_total = F.when(
            bucket["magnitude"] == magnitude, F.col("total")
        ).otherwise(0.0)
        return acc + (bucket["sum"] - trial_total)

    peer_total = F.aggregate("parts", F.lit(0.0), add_peer_sum)
    return (
        join_groups(trial_means, regional_stats, COHORT_METRIC_KEYS)
        .withColumn(
            "peer_mean", F.try_divide(peer_total, F.expr("cohort_readings - readings"))
        )
        .select(
            "trial_id",
            "metric",
            F.expr("readings / cohort_readings").alias("own_share"),
            "peer_trials",
            "peer_mean",
            difference_with_tolerance("trial_mean", "peer_mean").alias("gap"),
        )
    )


def peer_outliers(trial_means: DataFrame, z_threshold: float = 2.0) -> DataFrame:
    """Return the trial means whose absolute z-score within their region exceeds ``z_threshold``."""
    regional_stats = trial_means.groupBy(COHORT_METRIC_KEYS).agg(
        F.count("*").alias("cohort_trials"),
        F.avg("trial_mean").alias("peer_mean"),
        F.stddev_samp("trial_mean").alias("peer_sd"),
    )
    z_score = F.try_divide(F.expr("trial_mean - peer_mean"), snap_to_zero("peer_sd"))
    return (
        join_groups(trial_means, regional_stats, COHORT_METRIC_KEYS)
        .select(
            "trial_id", "metric", "cohort_trials", "trial_mean", "peer_mean", "peer_sd"
        )
        .withColumn("z_score", z_score)
        .filter(difference_with_tolerance(F.abs("z_score"), z_threshold) > 0)
        .withColumn("side", F.expr("if(z_score > 0, 'high', 'low')"))
    )


def classify_peer_position(trial_means: DataFrame, band_pct: float = 5.0) -> DataFrame:
    """Classify each trial on yield, nitrogen efficiency and soil nitrogen, and overall by majority.

    A score within ``band_pct`` percent of the mean of the region's trials is labeled ``In Line``.
    """
    grain_yield, n_rate, nitrate = (
        F.max(F.when(F.col("metric") == metric, F.col("trial_mean")))
        for metric in POSITION_METRICS
    )
    scores = {
        "yield": grain_yield,
        "efficiency": F.when(n_rate > 0, grain_yield / n_rate),
        "soil": nitrate,
    }
    trial_scores = trial_means.groupBy("trial_id", *COHORT_KEYS).agg(
        *(scores[name].alias(name) for name in scores)
    )
    regional_stats = trial_scores.groupBy(COHORT_KEYS).agg(
        *(F.avg(name).alias(f"peer_{name}") for name in scores)
    )

    def compute_vote(name: str) -> Column:
        pct_gap = F.when(
            F.col(f"peer_{name}") > 0, percent_difference(name, f"peer_{name}")
        )
        return F.signum(pct_gap) * (
            difference_with_tolerance(F.abs(pct_gap), band_pct) > 0
        ).cast("int")

    def label_position(votes: Column | str) -> Column:
        return label_by_sign(
            votes, negative="Below Average", zero="In Line", positive="Above Average"
        )

    joined = join_groups(
        trial_scores.dropna(how="all", subset=list(scores)), regional_stats, COHORT_KEYS
    )
    votes = joined.withColumns({name: compute_vote(name) for name in scores})
    return votes.select(
        "trial_id",
        *COHORT_KEYS,
        *(label_position(name).alias(f"{name}_position") for name in scores),
        label_position(sum(F.zeroifnull(name) for name in scores)).alias("overall"),
    )
