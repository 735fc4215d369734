"""Jobs that fit statistical models to the whole trial network."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.learning import regression
from fieldbrief.learning.bootstrap import bootstrap_lift
from fieldbrief.learning.clusters import cluster_soil_profiles
from fieldbrief.learning.effects import estimate_adjusted_effects
from fieldbrief.learning.forecast import (
    YieldForecast,
    prepare_forecast_inputs,
    compute_holdout_rmse,
)
from fieldbrief.learning.neighbours import find_nearest_neighbours
from fieldbrief.learning.robust import compute_sigma_clipped_means
from fieldbrief.learning.soil import build_soil_profiles
from fieldbrief.operators.readings import arm_means, compute_cohort_trial_means
from fieldbrief.operators.treatments import reduced_margins
from fieldbrief.session import new_scratch_path
from fieldbrief.sources.store import StoredTable
from fieldbrief.sources.tables import Source, TrialData

logger = logging.getLogger(__name__)


def robust_regional_benchmarks(
    spark: SparkSession, source: Source, max_sds: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped regional means, excluding outlier trials (e.g. from hail damage)."""
    data = TrialData(spark, source)
    return compute_sigma_clipped_means(
        compute_cohort_trial_means(data.plots, data.trials), max_sds
    )


def bootstrap_product_lift(
    spark: SparkSession, source: Source, num_resamples: int = 1_000
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each product's mean yield lift, resampling trials."""
    data = TrialData(spark, source)
    margins = reduced_margins(data.plots, data.regimes, ["yield"])
    return bootstrap_lift(margins, data.trials, num_resamples)


def adjusted_product_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each treatment's yield effect, controlling for differences between trial sites."""
    data = TrialData(spark, source)
    return estimate_adjusted_effects(
        arm_means(data.plots, data.regimes, ["yield"]), data.trials
    )


def nitrogen_response_curves(
    spark: SparkSession, source: Source, reduction: float = 40.0
) -> DataFrame:
    """Fit each region's nitrogen response curve and estimate the yield loss from a reduction."""
    return regression.fit_nitrogen_response(TrialData(spark, source).plots, reduction)


def yield_drivers(
    spark: SparkSession, source: Source, min_trials: int = 12
) -> DataFrame:
    """Identify the in-season metrics that explain yield variation across each crop's trials."""
    data = TrialData(spark, source)
    return regression.fit_yield_drivers(data.plots, data.trials, min_trials=min_trials)


def similar_trials(
    spark: SparkSession, source: Source, num_neighbours: int = 5
) -> DataFrame:
    """Find each trial's nearest same-crop neighbours by soil profile, as a comparison group."""
    data = TrialData(spark, source)
    return find_nearest_neighbours(
        build_soil_profiles(data.page_records), data.trials, num_neighbours
    )


def soil_peer_groups(
    spark: SparkSession, source: Source, num_clusters: int = 6
) -> DataFrame:
    """Cluster trials by soil profile so that similar fields can be compared across states."""
    return cluster_soil_profiles(
        build_soil_profiles(TrialData(spark, source).page_records), num_clusters
    )


def predict_plot_yield(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each plot's yield from in-season readings and report the RMSE on held-out trials.

    Writes the ``model``, the ``predictions`` from the reloaded model, and their ``errors``.
    """
    output = output or new_scratch_path(spark, "yield-forecast")
    inputs = prepare_forecast_inputs(TrialData(spark, source).plots)
    columns = ["plot_id", "trial_id", "held_out", "actual_yield", "predicted_yield"]
    fitted_model = YieldForecast.fit(inputs)
    if fitted_model is None:
        logger.warning("No harvested plots to learn from.")
        return inputs.withColumn("predicted_yield", F.lit(None).cast("double")).select(
            columns
        )

    fitted_model.save(f"{output}/model")
    loaded_model = YieldForecast.load(spark, f"{output}/model")
    predictions = loaded_model.predict(inputs).select(*columns, "crop")
    stored = StoredTable(spark, f"{output}/predictions").write(predictions)
    errors = (
        StoredTable(spark, f"{output}/errors")
        .write(compute_holdout_rmse(stored))
        .first()
    )
    logger.info(
        "RMSE on %d held-out plots: %s, against %s for the crop's mean.", *errors
    )
    return stored.select(columns)
