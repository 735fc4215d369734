"""Aggregate the fertilizer application log by treatment arm and trial."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.domain import ARM_KEYS, NUTRIENTS
from fieldbrief.functions.numeric import (
    difference_with_tolerance,
    finite_or_null,
    leader,
)
from fieldbrief.operators.readings import filter_arm_rows
from fieldbrief.operators.regimes import Regimes


def clean_fertilizer_applications(
    applications: DataFrame, regimes: Regimes
) -> DataFrame:
    """Return deduplicated applications with an arm and a finite rate, keeping negative corrections."""
    valid_applications = filter_arm_rows(applications, regimes).filter(
        finite_or_null("rate").isNotNull()
    )
    projected = valid_applications.select(
        "application_id", *ARM_KEYS, "fertilizer", "nutrient", "timing", "rate"
    )
    return projected.distinct()


def compute_nutrient_totals(applications: DataFrame) -> DataFrame:
    """Return N, P, K and S totals per arm, with the main nitrogen source and its timings."""
    total_cols = {f"{nutrient.lower()}_total": nutrient for nutrient in NUTRIENTS}
    source_totals = applications.groupBy(
        *ARM_KEYS, _when_nitrogen("fertilizer").alias("source")
    ).agg(
        *(_total(nutrient).alias(name) for name, nutrient in total_cols.items()),
        F.sort_array(F.collect_set(_when_nitrogen("timing"))).alias("timings"),
    )
    n_supplied = F.when(F.col("source").isNotNull(), F.col("n_total"))
    sources = F.collect_list(
        F.struct("source", "timings", n_supplied.alias("supplied"))
    )
    arm_totals = source_totals.groupBy(ARM_KEYS).agg(
        *(F.sum(name).alias(name) for name in total_cols),
        leader(sources, "supplied").alias("main"),
    )
    return arm_totals.select(
        *ARM_KEYS,
        *total_cols,
        F.col("main.source").alias("main_n_source"),
        F.when(F.size("main.timings") > 0, F.array_join("main.timings", ",")).alias(
            "timings"
        ),
    )


def compute_nitrogen_rate_ranges(applications: DataFrame) -> DataFrame:
    """Return the maximum and minimum nitrogen rate of each fertilizer across a trial's arms.

    An arm that did not receive the fertilizer is treated as having a rate of 0.
    """
    arm_rates = applications.groupBy(
        *ARM_KEYS, _when_nitrogen("fertilizer").alias("fertilizer")
    ).agg(F.sum("rate").alias("rate"))
    trial_window = Window.partitionBy("trial_id")
    missing_arm_rate = F.when(F.count("*") < F.max("arms"), 0.0)
    rate_ranges = (
        arm_rates.withColumn(
            "arm_no", F.dense_rank().over(trial_window.orderBy("product", "regime"))
        )
        .withColumn("arms", F.max("arm_no").over(trial_window))
        .filter("fertilizer IS NOT NULL")
        .groupBy("trial_id", "fertilizer")
        .agg(
            F.greatest(F.max("rate"), missing_arm_rate).alias("max_rate"),
            F.least(F.min("rate"), missing_arm_rate).alias("min_rate"),
        )
    )
    reduction = difference_with_tolerance("min_rate", "max_rate")
    return rate_ranges.withColumns(
        {"reduction": reduction, "is_reduced": reduction < 0}
    )


def check_baseline_uniformity(applications: DataFrame) -> DataFrame:
    """Check whether all arms of a trial received the same P, K and S, so only nitrogen varies."""
    baseline_nutrients = [nutrient for nutrient in NUTRIENTS if nutrient != "N"]

    def is_uniform(nutrient: str) -> Column:
        has_zero_spread = (
            difference_with_tolerance(F.max(nutrient), F.min(nutrient)) == 0
        )
        return has_zero_spread.alias(f"{nutrient.lower()}_uniform")

    return (
        applications.groupBy(ARM_KEYS)
        .agg(*(_total(nutrient).alias(nutrient) for nutrient in baseline_nutrients))
        .groupBy("trial_id")
        .agg(F.count("*").alias("arms"), *map(is_uniform, baseline_nutrients))
        .withColumn("is_isolated", F.expr("p_uniform AND k_uniform AND s_uniform"))
    )


def _total(nutrient: str) -> Column:
    return F.sum(F.when(F.col("nutrient") == nutrient, F.col("rate")).otherwise(0.0))


def _when_nitrogen(col_name: str) -> Column:
    return F.when(F.col("nutrient") == "N", F.col(col_name))
