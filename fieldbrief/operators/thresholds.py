"""Compare trial metrics with agronomic sufficiency ranges and targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.functions.agronomy import classify_sufficiency
from fieldbrief.functions.numeric import (
    difference_with_tolerance,
    finite_or_null,
    leader,
    percent_difference,
)
from fieldbrief.operators.skew import broadcast_if_small


def with_bounds(metrics_df: DataFrame, metric_catalog: DataFrame) -> DataFrame:
    """Add the ``lo`` and ``hi`` bounds for each ``metric``. Missing or non-finite bounds are null."""
    bounds_df = metric_catalog.select(
        "metric", finite_or_null("lo").alias("lo"), finite_or_null("hi").alias("hi")
    )
    return metrics_df.join(broadcast_if_small(bounds_df), "metric", "left")


def classify_thresholds(trial_means: DataFrame, metric_catalog: DataFrame) -> DataFrame:
    """Classify each trial's mean for each metric as deficient, sufficient, high or unrated."""
    return (
        with_bounds(trial_means, metric_catalog)
        .select("trial_id", "metric", "trial_mean", "lo", "hi")
        .withColumn("band", classify_sufficiency("trial_mean", "lo", "hi"))
    )


def limiting_factor(
    trial_means: DataFrame, metric_catalog: DataFrame, trials: DataFrame
) -> DataFrame:
    """Return each trial's metric with the largest percentage shortfall from its required level.

    The required level is the trial's own target for ``stand``, and ``lo`` for all other metrics.
    """
    shortfalls_df = (
        with_bounds(trial_means, metric_catalog)
        .filter("metric = 'stand' OR trial_mean < lo")
        .join(trials.select("trial_id", "target_stand"), "trial_id", "left")
        .withColumn(
            "needed", finite_or_null(F.expr("if(metric = 'stand', target_stand, lo)"))
        )
        .filter(
            (F.col("needed") > 0)
            & (difference_with_tolerance("trial_mean", "needed") < 0)
        )
        .withColumn("shortfall_pct", -percent_difference("trial_mean", "needed"))
    )
    candidates = F.collect_list(
        F.struct("metric", "trial_mean", "needed", "shortfall_pct")
    )
    return (
        shortfalls_df.groupBy("trial_id")
        .agg(
            leader(candidates, "shortfall_pct").alias("worst"),
            F.count("*").alias("shortfalls"),
        )
        .select("trial_id", "worst.*", "shortfalls")
    )
