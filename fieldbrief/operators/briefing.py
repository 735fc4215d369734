"""Trial-level views that combine multiple pages and tables."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import (
    ARM_KEYS,
    FERTILIZER_PAGE,
    FULL_REGIME,
    FULL_RATE_FIELD,
    SETUP_PAGE,
    SOIL_PAGE,
    SOIL_REPLICATES_PAGE,
    TISSUE_BY_ARM_PAGE,
)
from fieldbrief.functions.agronomy import is_control, is_reduced_product
from fieldbrief.functions.columns import record
from fieldbrief.functions.jsontext import get_json_number
from fieldbrief.functions.numeric import (
    TOLERANCE,
    difference_with_tolerance,
    finite_or_null,
    percent_of,
)
from fieldbrief.operators.readings import deduplicate_readings, filter_arm_rows, reading
from fieldbrief.operators.records import extract_page_facts, parse_page_objects
from fieldbrief.operators.regimes import Regimes

_TRIAL_REGISTRY_COLUMNS = (
    "trial_id trial_name grower field_name county state crop planting_date full_rate reduced_rate"
).split()
_SITE_METRICS = ["stand", "fresh_weight", "tissue_n", "soil_nitrate"]


class PageMetric(NamedTuple):
    """A page's metric, averaged over the ``site``, ``replicates``, ``arms`` or ``full control``."""

    page: int
    metric: str
    scope: str = "site"


class CrossCheck(NamedTuple):
    """A stated and a derived metric that should match within a rounding tolerance."""

    name: str
    stated: PageMetric
    derived: PageMetric
    allowance: float


CROSS_CHECKS = (
    CrossCheck(
        "nitrate",
        PageMetric(SOIL_PAGE, "Nitrate (lbs)"),
        PageMetric(SOIL_REPLICATES_PAGE, "Total_Nitrate_lbs", "replicates"),
        allowance=0.1,
    ),
    CrossCheck(
        "tissue_n",
        PageMetric(TISSUE_BY_ARM_PAGE, "N_Site_Average"),
        PageMetric(TISSUE_BY_ARM_PAGE, "N_Percent", "arms"),
        allowance=0.05,
    ),
    CrossCheck(
        "full_rate",
        PageMetric(SETUP_PAGE, FULL_RATE_FIELD),
        PageMetric(FERTILIZER_PAGE, "N_Total_lb_ac", "full control"),
        allowance=0.5,
    ),
)


def build_trial_fact_sheet(
    trials: DataFrame, plots_df: DataFrame, page_records_df: DataFrame, regimes: Regimes
) -> DataFrame:
    """Build one row per registered trial with the headline metrics for its briefing."""
    yield_col = F.col(reading("yield"))
    trial_metrics_df = (
        deduplicate_readings(
            filter_arm_rows(plots_df, regimes), ARM_KEYS, ["yield", *_SITE_METRICS]
        )
        .groupBy("trial_id")
        .agg(
            F.count_distinct("product", "regime").alias("arms"),
            F.avg(F.when(is_control(FULL_REGIME), yield_col)).alias("control_yield"),
            F.avg(F.when(is_reduced_product(), yield_col)).alias("treated_yield"),
            *(F.avg(reading(metric)).alias(metric) for metric in _SITE_METRICS),
        )
    )
    soil_df = parse_page_objects(page_records_df, SOIL_PAGE).select(
        "trial_id", get_json_number("members", "pH").alias("soil_ph")
    )
    n_diff = finite_or_null(difference_with_tolerance("reduced_rate", "full_rate"))
    return (
        trials.join(trial_metrics_df, "trial_id", "left")
        .join(soil_df, "trial_id", "left")
        .select(
            *_TRIAL_REGISTRY_COLUMNS,
            n_diff.alias("n_diff"),
            percent_of(n_diff, "full_rate").alias("n_diff_pct"),
            F.zeroifnull("arms").alias("arms"),
            "control_yield",
            "treated_yield",
            difference_with_tolerance("treated_yield", "control_yield").alias(
                "yield_gap"
            ),
            *_SITE_METRICS,
            "soil_ph",
        )
    )


def reconcile_pages(page_records_df: DataFrame, regimes: Regimes) -> DataFrame:
    """Compare the values stated in a report with the same values derived from its detail records."""
    is_arm_row = F.col("product").isNotNull()
    is_replicate_row = F.col("replicate_no").isNotNull()
    scope_filters = {
        "site": ~is_arm_row & ~is_replicate_row,
        "replicates": is_replicate_row,
        "arms": is_arm_row,
        "full control": is_control(FULL_REGIME),
    }

    def average_metric(spec: PageMetric) -> Column:
        matches_metric = (F.col("page") == spec.page) & (F.col("metric") == spec.metric)
        return F.avg(F.when(matches_metric & scope_filters[spec.scope], F.col("value")))

    def aggregate_arm(check: CrossCheck) -> Column:
        return record(
            stated=average_metric(check.stated), derived=average_metric(check.derived)
        ).alias(check.name)

    def aggregate_trial(check: CrossCheck) -> Column:
        stated = F.avg(f"{check.name}.stated")
        derived = F.avg(f"{check.name}.derived")
        within_tolerance = F.abs(stated - derived) <= check.allowance + TOLERANCE
        return record(
            check_name=F.lit(check.name),
            stated=stated,
            derived=derived,
            agrees=within_tolerance,
        )

    metric_specs = [
        spec for check in CROSS_CHECKS for spec in (check.stated, check.derived)
    ]
    records_df = page_records_df.filter(
        F.col("page").isin([spec.page for spec in metric_specs])
    )
    is_checked_metric = reduce(
        operator.or_,
        (F.col("record_key").endswith(spec.metric) for spec in metric_specs),
    )
    return (
        extract_page_facts(records_df, regimes)
        .filter(is_checked_metric)
        .groupBy(*ARM_KEYS, "page")
        .agg(*map(aggregate_arm, CROSS_CHECKS))
        .groupBy("trial_id")
        .agg(F.inline(F.array(*map(aggregate_trial, CROSS_CHECKS))))
        .filter("agrees IS NOT NULL")
    )
