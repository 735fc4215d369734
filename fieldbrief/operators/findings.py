"""Precompute each report page's findings per trial so the model does not have to do arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.domain import (
    ARM_KEYS,
    COHORT_KEYS,
    FERTILIZER_PAGE,
    FRESH_WEIGHT_PAGE,
    FULL_REGIME,
    FULL_RATE_FIELD,
    HARVEST_PAGE,
    NUTRIENTS,
    REDUCED_REGIME,
    REDUCED_RATE_FIELD,
    SETUP_PAGE,
    SOIL_PAGE,
    SOIL_REPLICATES_PAGE,
    STAND_PAGE,
    TISSUE_BY_ARM_PAGE,
    TISSUE_PAGE,
)
from fieldbrief.functions.agronomy import (
    UNIFORMITY_THRESHOLD_PCT,
    control_value,
    classify_nitrogen_cut,
    extra_cut,
    is_control,
    is_reduced_product,
    classify_sufficiency,
)
from fieldbrief.functions.columns import ColumnOrName, record
from fieldbrief.functions.jsontext import get_json_number
from fieldbrief.functions.numeric import (
    label_by_sign,
    difference_with_tolerance,
    finite_or_null,
    leader,
    percent_difference,
    percent_of,
)
from fieldbrief.operators.benchmark_files import (
    REGIONAL_PREFIX,
    parse_files,
    extract_regional_values,
)
from fieldbrief.operators.readings import get_trial_cohorts
from fieldbrief.operators.records import (
    pivot_arm_values,
    extract_page_facts,
    parse_page_objects,
    get_rating_score,
)
from fieldbrief.operators.regimes import Regimes
from fieldbrief.operators.skew import broadcast_if_small, join_groups
from fieldbrief.operators.thresholds import with_bounds
from fieldbrief.session import checkpoint_df


def with_regional_means(
    values: DataFrame,
    trials: DataFrame,
    by: Sequence[str] = (),
    **mean_cols: ColumnOrName,
) -> DataFrame:
    """Add the mean of each given column, grouped by cohort and ``by``; null without a cohort.

    ``values`` feeds both the aggregation and the final join, so it is checkpointed to avoid
    recomputation.
    """
    group_keys = [*COHORT_KEYS, *by]
    with_cohorts = checkpoint_df(
        values.join(get_trial_cohorts(trials), "trial_id", "left")
    )
    regional_means = with_cohorts.groupBy(group_keys).agg(
        *(F.avg(col).alias(name) for name, col in mean_cols.items())
    )
    return join_groups(with_cohorts, regional_means, group_keys, "left")


def trial_setup(
    page_records: DataFrame, trials: DataFrame, nitrogen: DataFrame | None = None
) -> DataFrame:
    """Compare the nitrogen reduction on the setup page with the regional average.

    The average comes from the ``nitrogen`` benchmarks if provided, and is otherwise computed from
    the region's setup pages.
    """
    planned_rates = parse_page_objects(page_records, SETUP_PAGE).select(
        "trial_id",
        get_json_number("members", FULL_RATE_FIELD).alias("full_n"),
        get_json_number("members", REDUCED_RATE_FIELD).alias("reduced_n"),
    )
    reductions = planned_rates.withColumn(
        "cut_pct", percent_difference("reduced_n", "full_n")
    )
    if nitrogen is None:
        enriched = with_regional_means(reductions, trials, regional_pct="cut_pct")
    else:
        benchmarks = nitrogen.selectExpr(
            *COHORT_KEYS, "avg_percent_of_n_reduced AS regional_pct"
        )
        enriched = reductions.join(get_trial_cohorts(trials), "trial_id", "left")
        enriched = join_groups(enriched, benchmarks, COHORT_KEYS, "left")
    return (
        enriched.select(*reductions.columns, "regional_pct")
        .withColumn("extra_cut", extra_cut("full_n", "reduced_n", "regional_pct"))
        .withColumn("stance", classify_nitrogen_cut("extra_cut"))
    )


def analyze_soil_fertility(
    page_records: DataFrame, trials: DataFrame, benchmark_files: DataFrame
) -> DataFrame:
    """Compare soil levels with stored regional benchmarks and find the lowest-rated nutrient."""
    metric_key = F.substr("metric", F.lit(len(REGIONAL_PREFIX) + 1))
    benchmarks = (
        extract_regional_values(
            parse_files(benchmark_files).filter(F.col("page") == SOIL_PAGE)
        )
        .filter(
            F.col("metric").startswith(REGIONAL_PREFIX) & (F.col("regional_value") != 0)
        )
        .groupBy(COHORT_KEYS)
        .agg(
            F.collect_list(record(key=metric_key, level="regional_value")).alias(
                "averages"
            )
        )
    )

    def compute_gap(average: Column) -> Column:
        gap = difference_with_tolerance(
            get_json_number("members", average["key"]), average["level"]
        )
        return record(key=average["key"], gap=gap, level=average["level"])

    def compute_pct_gap(comparison: Column) -> Column:
        pct_gap = 100 * comparison["gap"] / comparison["level"]
        return record(key=comparison["key"], pct_gap=pct_gap, size=F.abs(pct_gap))

    def build_rating(rank: int, nutrient: str) -> Column:
        return record(
            rank=F.lit(rank),
            nutrient=F.lit(nutrient),
            weakness=-get_rating_score(nutrient),
        )

    averages = F.coalesce("averages", F.array())
    gaps = F.filter(
        F.transform(averages, compute_gap),
        lambda comparison: comparison["gap"].isNotNull(),
    )
    ratings = F.array(
        *(build_rating(rank, nutrient) for rank, nutrient in enumerate(NUTRIENTS))
    )
    return (
        parse_page_objects(page_records, SOIL_PAGE)
        .join(get_trial_cohorts(trials), "trial_id", "left")
        .join(broadcast_if_small(benchmarks), COHORT_KEYS, "left")
        .withColumns({"gaps": gaps, "weakest": leader(ratings, "weakness")})
        .withColumn("largest", leader(F.transform("gaps", compute_pct_gap), "size"))
        .selectExpr(
            "trial_id",
            "bigint(size(gaps)) AS compared",
            "bigint(size(filter(gaps, compared -> compared.gap > 0))) AS above_region",
            "largest.key AS largest_key",
            "largest.pct_gap AS largest_pct_gap",
            "weakest.nutrient AS weakest_nutrient",
            "-weakest.weakness AS weakest_score",
        )
    )


def analyze_tissue_status(
    page_records: DataFrame, trials: DataFrame, metric_catalog: DataFrame
) -> DataFrame:
    """Return each tissue nutrient's sufficiency band and percent gap from the regional mean."""

    def extract_level(nutrient: str) -> Column:
        return record(
            nutrient=F.lit(nutrient),
            metric=F.lit(f"tissue_{nutrient.lower()}"),
            tissue_pct=get_json_number("members", f"{nutrient}%"),
        )

    levels = (
        parse_page_objects(page_records, TISSUE_PAGE)
        .select("trial_id", F.inline(F.array(*map(extract_level, NUTRIENTS))))
        .filter("tissue_pct IS NOT NULL")
    )
    band = classify_sufficiency("tissue_pct", "lo", "hi").alias("band")
    classified = with_bounds(levels, metric_catalog).select(
        "trial_id", "nutrient", "tissue_pct", band
    )
    return with_regional_means(
        classified, trials, ["nutrient"], regional_mean="tissue_pct"
    ).select(
        *classified.columns,
        "regional_mean",
        percent_difference("tissue_pct", "regional_mean").alias("pct_gap"),
    )


def analyze_fertilizer_program(
    page_records: DataFrame, trials: DataFrame, regimes: Regimes
) -> DataFrame:
    """Compare the N reduction and P, K and S levels with the region, and check that only N varies."""
    total_fields = {
        nutrient.lower(): f"{nutrient}_Total_lb_ac" for nutrient in NUTRIENTS
    }
    baseline_nutrients = [name for name in total_fields if name != "n"]
    max_spread = F.greatest(F.lit(0.0), *(_spread(name) for name in baseline_nutrients))
    programs = (
        pivot_arm_values(page_records, regimes, FERTILIZER_PAGE, **total_fields)
        .groupBy("trial_id")
        .agg(
            control_value("n", FULL_REGIME).alias("full_n"),
            control_value("n", REDUCED_REGIME).alias("reduced_n"),
            *(F.avg(name).alias(name) for name in baseline_nutrients),
            (max_spread == 0).alias("is_isolated"),
        )
        .withColumn("cut_pct", percent_difference("reduced_n", "full_n"))
    )
    mean_cols = {f"regional_{name}": name for name in ["cut_pct", *baseline_nutrients]}
    return with_regional_means(programs, trials, **mean_cols).select(
        "trial_id",
        "full_n",
        "reduced_n",
        "cut_pct",
        classify_nitrogen_cut(
            difference_with_tolerance("regional_cut_pct", "cut_pct")
        ).alias("stance"),
        *(
            difference_with_tolerance(name, f"regional_{name}").alias(f"{name}_gap")
            for name in baseline_nutrients
        ),
        "is_isolated",
    )


def analyze_soil_replicates(
    page_records: DataFrame,
    trials: DataFrame,
    benchmark_files: DataFrame,
    regimes: Regimes,
) -> DataFrame:
    """Aggregate each soil metric across replicates and compare it with the stored benchmark."""
    regional_values = extract_regional_values(
        parse_files(benchmark_files).filter(F.col("page") == SOIL_REPLICATES_PAGE)
    )
    benchmarks = regional_values.selectExpr(
        *COHORT_KEYS, "metric AS key", "regional_value AS regional_mean"
    )
    site_stats = _compute_replicate_stats(page_records, regimes)
    return (
        site_stats.join(get_trial_cohorts(trials), "trial_id", "left")
        .withColumn("key", F.concat(F.lit(REGIONAL_PREFIX), "metric"))
        .join(broadcast_if_small(benchmarks), [*COHORT_KEYS, "key"], "left")
        .select(*site_stats.columns, "regional_mean")
        .withColumn("gap", difference_with_tolerance("site_mean", "regional_mean"))
        .withColumn(
            "side",
            label_by_sign("gap", negative="below", zero="equal", positive="above"),
        )
    )


def analyze_soil_spread(
    page_records: DataFrame, trials: DataFrame, regimes: Regimes
) -> DataFrame:
    """Return each soil metric's within-trial spread and percent gap from the regional mean."""
    site_stats = _compute_replicate_stats(page_records, regimes).drop(
        "lowest", "highest"
    )
    site_stats = site_stats.withColumn(
        "spread_pct", percent_of("spread", F.abs("site_mean"))
    )
    return with_regional_means(
        site_stats, trials, ["metric"], regional_mean="site_mean"
    ).select(
        *site_stats.columns,
        percent_difference("site_mean", "regional_mean").alias("region_pct_gap"),
    )


def analyze_stand_count(
    page_records: DataFrame, trials: DataFrame, regimes: Regimes
) -> DataFrame:
    """Return stand uniformity, gaps from target and region, and the count of arms below control."""
    control_stand = control_value("stand").over(
        Window.partitionBy("trial_id", "regime")
    )
    stand_stats = (
        pivot_arm_values(page_records, regimes, STAND_PAGE, stand="")
        .filter("stand IS NOT NULL")
        .withColumn("control_stand", control_stand)
        .groupBy("trial_id")
        .agg(
            F.avg("stand").alias("mean_stand"),
            F.max("stand").alias("highest"),
            percent_of(_spread("stand"), F.avg("stand")).alias("spread_pct"),
            F.count_if(difference_with_tolerance("stand", "control_stand") < 0).alias(
                "arms_below_control"
            ),
        )
        .join(
            trials.select("trial_id", finite_or_null("target_stand").alias("target")),
            "trial_id",
            "left",
        )
    )
    return with_regional_means(stand_stats, trials, regional_stand="mean_stand").select(
        "trial_id",
        "mean_stand",
        "spread_pct",
        (difference_with_tolerance("spread_pct", UNIFORMITY_THRESHOLD_PCT) < 0).alias(
            "is_uniform"
        ),
        percent_difference("mean_stand", "target").alias("target_pct_gap"),
        percent_difference("mean_stand", "regional_stand").alias("region_pct_gap"),
        (difference_with_tolerance("highest", "target") < 0).alias("field_wide"),
        "arms_below_control",
    )


def analyze_early_vigor(
    page_records: DataFrame, trials: DataFrame, regimes: Regimes
) -> DataFrame:
    """Find the arm with the largest fresh weight gain in each trial.

    Its gain is compared with the regional mean of per-trial maximums. The best reduced-rate product
    is also compared with the reduced-rate control.
    """
    metrics = {"gain": "Fresh_Weight_Diff_g", "pct": "Percent_Diff"}
    max_product_gain = F.max(F.when(is_reduced_product(), F.col("gain")))
    vigor_stats = (
        pivot_arm_values(page_records, regimes, FRESH_WEIGHT_PAGE, **metrics)
        .filter("gain IS NOT NULL")
        .groupBy("trial_id")
        .agg(
            _top_arm("gain", "pct").alias("top"),
            F.max("gain").alias("max_gain"),
            difference_with_tolerance(
                max_product_gain, control_value("gain", REDUCED_REGIME)
            ).alias("product_margin"),
        )
    )
    return with_regional_means(vigor_stats, trials, regional_gain="max_gain").select(
        "trial_id",
        F.col("top.product").alias("top_product"),
        F.col("top.regime").alias("top_regime"),
        "max_gain",
        F.col("top.pct").alias("top_pct"),
        difference_with_tolerance("max_gain", "regional_gain").alias("region_margin"),
        "product_margin",
    )


def analyze_tissue_treatment(
    page_records: DataFrame, trials: DataFrame, regimes: Regimes
) -> DataFrame:
    """Summarize tissue N and P across arms: site mean, spread, top arm and products vs. control."""
    product_mean = F.avg(F.when(is_reduced_product(), F.col("level")))
    site_stats = (
        pivot_arm_values(
            page_records, regimes, TISSUE_BY_ARM_PAGE, n="N_Percent", p="P_Percent"
        )
        .selectExpr(*ARM_KEYS, "stack(2, 'N', n, 'P', p) AS (nutrient, level)")
        .filter("level IS NOT NULL")
        .groupBy("trial_id", "nutrient")
        .agg(
            F.avg("level").alias("site_mean"),
            _spread("level").alias("spread"),
            _top_arm("level").alias("top"),
            difference_with_tolerance(
                product_mean, control_value("level", FULL_REGIME)
            ).alias("reduced_vs_control"),
        )
    )
    return with_regional_means(
        site_stats, trials, ["nutrient"], regional_mean="site_mean"
    ).select(
        "trial_id",
        "nutrient",
        "site_mean",
        "spread",
        F.col("top.product").alias("top_product"),
        F.col("top.regime").alias("top_regime"),
        "reduced_vs_control",
        percent_difference("site_mean", "regional_mean").alias("region_pct_gap"),
    )


def analyze_harvest(
    page_records: DataFrame, trials: DataFrame, regimes: Regimes
) -> DataFrame:
    """Compare each arm's yield and moisture with its controls and the region's full-rate controls."""
    metrics = {"grain_yield": ["yield", "yeild"], "moisture": "moisture"}
    control_cols = {
        "matched": control_value("grain_yield").over(
            Window.partitionBy("trial_id", "regime")
        ),
        "full_moisture": control_value("moisture", FULL_REGIME).over(
            Window.partitionBy("trial_id")
        ),
    }
    arms = (
        pivot_arm_values(page_records, regimes, HARVEST_PAGE, **metrics)
        .dropna(how="all", subset=list(metrics))
        .withColumns(control_cols)
    )
    mean_cols = {
        f"regional_{name}": F.when(is_control(FULL_REGIME), F.col(name))
        for name in metrics
    }
    return with_regional_means(arms, trials, **mean_cols).select(
        *ARM_KEYS,
        *metrics,
        difference_with_tolerance("grain_yield", "matched").alias("yield_vs_matched"),
        difference_with_tolerance("moisture", "full_moisture").alias(
            "moisture_vs_full"
        ),
        difference_with_tolerance("grain_yield", "regional_grain_yield").alias(
            "yield_vs_region"
        ),
        difference_with_tolerance("moisture", "regional_moisture").alias(
            "moisture_vs_region"
        ),
    )


def harvest_spread(arms: DataFrame) -> DataFrame:
    """Return each trial's yield and moisture range across the arms from :func:`analyze_harvest`."""
    spreads = (
        _spread(name).alias(f"{name}_spread") for name in ("grain_yield", "moisture")
    )
    return arms.groupBy("trial_id").agg(*spreads)


def _compute_replicate_stats(page_records: DataFrame, regimes: Regimes) -> DataFrame:
    facts = extract_page_facts(
        page_records.filter(F.col("page") == SOIL_REPLICATES_PAGE), regimes
    )
    return (
        facts.withColumn(
            "level", F.expr("if(replicate_no > 0 AND metric != 'ID', value, NULL)")
        )
        .groupBy("trial_id", "page", "metric")
        .agg(
            F.count("level").alias("replicates"),
            F.avg("level").alias("site_mean"),
            F.min("level").alias("lowest"),
            F.max("level").alias("highest"),
            _spread("level").alias("spread"),
        )
        .filter("replicates > 0")
        .drop("page")
    )


def _spread(col_name: str) -> Column:
    return difference_with_tolerance(F.max(col_name), F.min(col_name))


def _top_arm(score_col: str, *extra_cols: str) -> Column:
    """Return the highest-scoring arm. A record has few arms, so the collected list stays small."""
    return leader(
        F.collect_list(F.struct("product", "regime", score_col, *extra_cols)), score_col
    )
