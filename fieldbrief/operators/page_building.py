"""Build the facts for all nine report pages from the plot and fertilizer tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.domain import (
    ARM_KEYS,
    FERTILIZER_PAGE,
    FRESH_WEIGHT_PAGE,
    FULL_REGIME,
    HARVEST_PAGE,
    NUTRIENTS,
    SETUP_PAGE,
    SOIL_PAGE,
    SOIL_REPLICATES_PAGE,
    STAND_PAGE,
    TISSUE_BY_ARM_PAGE,
    TISSUE_PAGE,
)
from fieldbrief.functions.agronomy import control_value
from fieldbrief.functions.columns import ColumnOrName, record
from fieldbrief.functions.numeric import (
    difference_with_tolerance,
    finite_or_null,
    percent_difference,
)
from fieldbrief.operators.fertilizer import (
    clean_fertilizer_applications,
    compute_nutrient_totals,
    compute_nitrogen_rate_ranges,
)
from fieldbrief.operators.readings import deduplicate_readings, filter_arm_rows, reading
from fieldbrief.operators.regimes import Regimes
from fieldbrief.session import checkpoint_df
from fieldbrief.sources.tables import PLOT_METRICS

# Maps each arm-level result column to the (page, metric) it is reported under.
ARM_RESULTS = {
    **{
        f"{nutrient.lower()}_total": (FERTILIZER_PAGE, f"{nutrient}_Total_lb_ac")
        for nutrient in NUTRIENTS
    },
    "n_diff": (FERTILIZER_PAGE, "N_Diff_from_Full"),
    "n_diff_pct": (FERTILIZER_PAGE, "N_Percent_Diff"),
    "stand": (STAND_PAGE, "stand"),
    "weight_diff": (FRESH_WEIGHT_PAGE, "Fresh_Weight_Diff_g"),
    "weight_diff_pct": (FRESH_WEIGHT_PAGE, "Percent_Diff"),
    "tissue_n": (TISSUE_BY_ARM_PAGE, "N_Percent"),
    "tissue_p": (TISSUE_BY_ARM_PAGE, "P_Percent"),
    "grain_yield": (HARVEST_PAGE, "yield"),
    "moisture": (HARVEST_PAGE, "moisture"),
}

# Maps the (page, key) of each site mean to the plot metric it averages.
SITE_RESULTS = {
    (SOIL_PAGE, "Nitrate (lbs)"): "soil_nitrate",
    **{
        (TISSUE_PAGE, f"{nutrient}%"): f"tissue_{nutrient.lower()}"
        for nutrient in NUTRIENTS
    },
    (TISSUE_BY_ARM_PAGE, "N_Site_Average"): "tissue_n",
    (TISSUE_BY_ARM_PAGE, "P_Site_Average"): "tissue_p",
}

# Record key templates for each fertilizer's nitrogen rates.
FERTILIZER_KEYS = {
    "max_rate": "Max_%s_N_lb_ac_applied",
    "min_rate": "Min_%s_N_lb_ac_applied",
    "reduction": "%s_N_lb_ac_Reduction",
}

SETUP_ENTITIES = ("experiment__", "location__", "protocol__")
REPLICATE_NITRATE = "Total_Nitrate_lbs"


def build_measured_facts(
    plots: DataFrame, applications: DataFrame, regimes: Regimes
) -> DataFrame:
    """Build every fact that has a finite number or a text value in the source tables.

    Plots are aggregated to per-arm means once, and the result is reused for six of the pages.
    """
    arms = checkpoint_df(build_arm_profiles(plots, regimes, PLOT_METRICS))
    cleaned_applications = checkpoint_df(
        clean_fertilizer_applications(applications, regimes)
    )
    arms_with_diffs = _with_control_differences(arms, "fresh_weight", "weight_diff")
    nutrient_totals = _with_control_differences(
        compute_nutrient_totals(cleaned_applications), "n_total", "n_diff"
    )
    return _union_valid_facts(
        _build_setup_facts(plots),
        _build_site_facts(arms),
        _build_arm_facts(arms_with_diffs),
        _build_arm_facts(nutrient_totals),
        _build_fertilizer_facts(cleaned_applications),
        _build_replicate_facts(plots, regimes),
    )


def build_stand_and_harvest_facts(plots: DataFrame, regimes: Regimes) -> DataFrame:
    """Build only the stand and harvest page facts of :func:`build_measured_facts`."""
    return _union_valid_facts(
        _build_arm_facts(
            build_arm_profiles(plots, regimes, ["stand", "yield", "moisture"])
        )
    )


def build_arm_profiles(
    plots: DataFrame, regimes: Regimes, metrics: list[str]
) -> DataFrame:
    """Return one row per arm with each metric's mean; ``yield`` is renamed to ``grain_yield``."""
    readings = deduplicate_readings(filter_arm_rows(plots, regimes), ARM_KEYS, metrics)
    means = readings.groupBy(ARM_KEYS).agg(
        *(F.avg(reading(metric)).alias(metric) for metric in metrics)
    )
    return means.withColumnRenamed("yield", "grain_yield")


def _with_control_differences(
    arms: DataFrame, value_col: str, diff_col: str
) -> DataFrame:
    control = control_value(value_col, FULL_REGIME).over(Window.partitionBy("trial_id"))
    diffs = {
        diff_col: difference_with_tolerance(value_col, "control"),
        f"{diff_col}_pct": percent_difference(value_col, "control"),
    }
    return arms.withColumn("control", control).withColumns(diffs)


def _fact_struct(page: int, metric: Column | str, value: ColumnOrName) -> Column:
    return record(page=F.lit(page), metric=F.lit(metric), value=value)


def _build_setup_facts(plots: DataFrame) -> DataFrame:
    setup_dtypes = {
        name: dtype
        for name, dtype in plots.dtypes
        if name.startswith(SETUP_ENTITIES) and dtype in ("string", "double")
    }

    def build_fact(name: str) -> Column:
        value, text = (
            (
                F.col("first")[name]
                if setup_dtypes[name] == dtype
                else F.lit(None).cast(dtype)
            )
            for dtype in ("double", "string")
        )
        return _fact_struct(SETUP_PAGE, name, value).withField("text_value", text)

    return (
        plots.groupBy(F.col("experiment__id").alias("trial_id"))
        .agg(F.min_by(F.struct(*setup_dtypes), "plot__id").alias("first"))
        .select("trial_id", F.inline(F.array(*map(build_fact, setup_dtypes))))
    )


def _build_site_facts(arms: DataFrame) -> DataFrame:
    means = (
        _fact_struct(page, key, F.avg(metric))
        for (page, key), metric in SITE_RESULTS.items()
    )
    sites = arms.groupBy("trial_id").agg(F.array(*means).alias("facts"))
    return sites.select("trial_id", F.inline("facts"))


def _build_arm_facts(arms: DataFrame) -> DataFrame:
    results = (
        _fact_struct(*ARM_RESULTS[name], name)
        for name in arms.columns
        if name in ARM_RESULTS
    )
    return arms.select(*ARM_KEYS, F.inline(F.array(*results)))


def _build_fertilizer_facts(applications: DataFrame) -> DataFrame:
    rates = (
        _fact_struct(FERTILIZER_PAGE, F.format_string(key_template, "fertilizer"), name)
        for name, key_template in FERTILIZER_KEYS.items()
    )
    return compute_nitrogen_rate_ranges(applications).select(
        "trial_id", F.inline(F.array(*rates))
    )


def _build_replicate_facts(plots: DataFrame, regimes: Regimes) -> DataFrame:
    block_plots = filter_arm_rows(plots.filter("plot__block > 0"), regimes)
    nitrate = _fact_struct(
        SOIL_REPLICATES_PAGE, REPLICATE_NITRATE, F.avg(reading("soil_nitrate"))
    )
    return (
        deduplicate_readings(block_plots, ["trial_id", "plot__block"], ["soil_nitrate"])
        .groupBy("trial_id", F.col("plot__block").alias("replicate_no"))
        .agg(nitrate.alias("fact"))
        .select("trial_id", "replicate_no", "fact.*")
    )


def _union_valid_facts(*dfs: DataFrame) -> DataFrame:
    facts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    missing_cols = {"replicate_no", "text_value"} - set(facts.columns)
    facts = facts.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))
    return facts.filter(
        finite_or_null("value").isNotNull() | F.col("text_value").isNotNull()
    )
