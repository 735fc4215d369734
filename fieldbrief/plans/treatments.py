"""Jobs that compare the treatments within each trial."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldbrief.functions.agronomy import UNIFORMITY_THRESHOLD_PCT
from fieldbrief.operators import fertilizer, treatments
from fieldbrief.operators.readings import arm_means
from fieldbrief.sources.tables import Source, TrialData


def site_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trial's site mean for every metric, weighting all arms equally."""
    return treatments.site_means(_load_arm_means(TrialData(spark, source)))


def within_trial_spread(
    spark: SparkSession,
    source: Source,
    uniform_below_pct: float = UNIFORMITY_THRESHOLD_PCT,
) -> DataFrame:
    """Compute each metric's spread across a trial's arms and flag the uniform metrics."""
    return treatments.within_trial_spread(
        _load_arm_means(TrialData(spark, source)), uniform_below_pct
    )


def delta_vs_control(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each arm with its trial's full-rate control on every metric."""
    return treatments.delta_vs_control(_load_arm_means(TrialData(spark, source)))


def matched_control_verdict(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each product against the untreated control under the same nitrogen regime."""
    data = TrialData(spark, source)
    return treatments.matched_control_verdict(
        _load_arm_means(data), data.metric_catalog
    )


def best_treatment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the arm with the highest value per trial and metric, including ties."""
    return treatments.best_treatment(_load_arm_means(TrialData(spark, source)))


def best_product_margin(
    spark: SparkSession,
    source: Source,
    metrics: Sequence[str] = ("fresh_weight", "yield"),
) -> DataFrame:
    """Tell by how much the best product beat the control under reduced nitrogen."""
    data = TrialData(spark, source)
    margins = treatments.reduced_margins(data.plots, data.regimes, metrics)
    return treatments.best_product_margin(margins)


def gap_vs_target(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each arm's stand with its target, separating field-wide from isolated shortfalls."""
    data = TrialData(spark, source)
    return treatments.gap_vs_target(_load_arm_means(data, ["stand"]), data.trials)


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Show how consistently each product out-yields the control under reduced nitrogen."""
    data = TrialData(spark, source)
    margins = treatments.reduced_margins(data.plots, data.regimes, ["yield"])
    return treatments.product_performance(margins, data.trials)


def nitrogen_replacement_value(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the nitrogen (lb/ac) each product replaces and how often yield was maintained."""
    data = TrialData(spark, source)
    effects = treatments.cut_effects(
        _load_arm_means(data, ["n_rate", "yield"]), data.trials
    )
    return treatments.mean_replacement(effects)


def yield_significance(
    spark: SparkSession, source: Source, alpha: float = 0.05
) -> DataFrame:
    """Test whether each arm's yield differs significantly from the full-rate control's."""
    data = TrialData(spark, source)
    return treatments.yield_significance(data.plots, data.regimes, alpha)


def nutrient_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the N, P, K and S applied to each arm and identify its primary nitrogen source."""
    return fertilizer.compute_nutrient_totals(
        _load_fertilizer_passes(TrialData(spark, source))
    )


def reduced_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the fertilizers that account for each trial's nitrogen reduction."""
    return fertilizer.compute_nitrogen_rate_ranges(
        _load_fertilizer_passes(TrialData(spark, source))
    )


def baseline_uniformity(spark: SparkSession, source: Source) -> DataFrame:
    """Check that nitrogen is the only nutrient that differs between a trial's arms."""
    return fertilizer.check_baseline_uniformity(
        _load_fertilizer_passes(TrialData(spark, source))
    )


def _load_arm_means(data: TrialData, metrics: Sequence[str] | None = None) -> DataFrame:
    return arm_means(data.plots, data.regimes, metrics)


def _load_fertilizer_passes(data: TrialData) -> DataFrame:
    return fertilizer.clean_fertilizer_applications(
        data.fertilizer_applications, data.regimes
    )
