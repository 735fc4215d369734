"""Per-group least-squares regressions, fitted from moments aggregated in Spark."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbrief.domain import COHORT_KEYS
from fieldbrief.functions.agronomy import is_control
from fieldbrief.functions.numeric import TOLERANCE, snap_to_zero
from fieldbrief.operators.readings import (
    deduplicate_readings,
    filter_not_null,
    filter_cohort_rows,
    reading,
    get_trial_crops,
    build_trial_profiles,
)
from fieldbrief.operators.skew import join_groups
from fieldbrief.session import checkpoint_df

YIELD_PREDICTORS = (
    "n_rate",
    "soil_nitrate",
    "stand",
    "fresh_weight",
    "tissue_n",
    "tissue_k",
)

_FIT_STAT_FIELDS = dict.fromkeys(["coefficient", "slope", "r_squared"], pa.float64())
_FIT_TYPE = pa.list_(pa.struct({"driver": pa.string(), **_FIT_STAT_FIELDS}))

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_THRESHOLD = 1e-11


def fit_nitrogen_response(
    plots: DataFrame, rate_reduction: float = 40.0, min_trials: int = 5
) -> DataFrame:
    """Fit each cohort's control yield as a quadratic in nitrogen rate, centred on the mean rate.

    ``cut_effect`` is the fitted change in yield at ``rate_reduction`` lb/ac below the mean rate. A
    cohort needs ``min_trials`` trials and three distinct rates. Central moments are computed in a
    second pass, because raw fourth powers of the rates would lose the curvature to rounding error.
    """
    rate_col = reading("n_rate")
    yield_col = reading("yield")
    control_plots = filter_cohort_rows(plots).where(is_control())
    readings = deduplicate_readings(
        control_plots, [*COHORT_KEYS, "trial_id"], ["n_rate", "yield"]
    )
    points = checkpoint_df(
        filter_not_null(readings, [rate_col, yield_col])
        .groupBy(*COHORT_KEYS, "trial_id", F.col(rate_col).alias("rate"))
        .agg(F.count("*").alias("weight"), F.avg(yield_col).alias("grain"))
    )
    cohort_stats = points.groupBy(COHORT_KEYS).agg(
        F.count_distinct("trial_id").alias("trials"),
        F.sum("weight").alias("plots"),
        F.expr("sum(weight * rate) / sum(weight) AS mean_rate"),
        F.expr("sum(weight * grain) / sum(weight) AS mean_grain"),
        F.min("rate").alias("lowest"),
        F.max("rate").alias("highest"),
    )
    moment_exprs = {
        "d2": "d*d",
        "d3": "d*d*d",
        "d4": "d*d*d*d",
        "dy": "d*y",
        "d2y": "d*d*y",
    }
    moments = (
        join_groups(
            points, cohort_stats.where(F.col("trials") >= min_trials), COHORT_KEYS
        )
        .selectExpr("*", "rate - mean_rate AS d", "grain - mean_grain AS y")
        .groupBy(COHORT_KEYS)
        .agg(
            *(
                F.first(name).alias(name)
                for name in ("plots", "mean_rate", "mean_grain")
            ),
            *(
                F.expr(f"sum(weight * {moment_exprs[name]}) / sum(weight) AS {name}")
                for name in moment_exprs
            ),
            F.expr("bool_or(lowest < rate AND rate < highest) AS has_three_rates"),
        )
    )
    return (
        moments.where("has_three_rates")
        .withColumn(
            "c", F.expr("try_divide(d2y * d2 - dy * d3, (d4 - d2 * d2) * d2 - d3 * d3)")
        )
        .withColumn("b", F.expr("try_divide(dy - c * d3, d2)"))
        .select(
            *COHORT_KEYS,
            "plots",
            "mean_rate",
            snap_to_zero(F.expr("mean_grain - c * d2")).alias("base_yield"),
            snap_to_zero("b").alias("slope"),
            snap_to_zero("c").alias("curvature"),
            snap_to_zero(
                F.col("c") * rate_reduction**2 - F.col("b") * rate_reduction
            ).alias("cut_effect"),
        )
    )


def fit_yield_drivers(
    plots: DataFrame,
    trials: DataFrame,
    predictors: Sequence[str] = YIELD_PREDICTORS,
    min_trials: int = 12,
) -> DataFrame:
    """Regress trial yield on all ``predictors`` per crop and return the standardized coefficients.

    Spark aggregates each crop to a covariance matrix, which is the only data passed to Python.
    Crops with a constant column or no unique solution are omitted.
    """
    fits = _fit_crop_regressions(
        _build_complete_profiles(plots, trials, predictors), predictors, min_trials
    )
    drivers = fits.select("*", F.inline("fit"))
    return drivers.select("crop", "driver", "trials", "coefficient", "r_squared")


def compute_yield_contributions(
    plots: DataFrame,
    trials: DataFrame,
    predictors: Sequence[str] = YIELD_PREDICTORS,
    min_trials: int = 12,
) -> DataFrame:
    """Compute each ``driver``'s ``contribution`` in bu/ac for the trials fitted by :func:`fit_yield_drivers`.

    A trial's contributions sum to the difference between its fitted yield and the crop mean.
    """
    profiles = checkpoint_df(_build_complete_profiles(plots, trials, predictors))
    fitted_df = join_groups(
        profiles, _fit_crop_regressions(profiles, predictors, min_trials), ["crop"]
    )
    deviations = F.zip_with(
        F.array(*predictors), "means", lambda value, mean: value - mean
    )
    return fitted_df.select(
        "trial_id", deviations.alias("distances"), F.posexplode("fit")
    ).selectExpr("trial_id", "col.driver", "col.slope * distances[pos] AS contribution")


def _build_complete_profiles(
    plots: DataFrame, trials: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    variables = [*predictors, "yield"]
    return filter_not_null(build_trial_profiles(plots, variables), variables).join(
        get_trial_crops(trials), "trial_id"
    )


def _fit_crop_regressions(
    profiles: DataFrame, predictors: Sequence[str], min_trials: int
) -> DataFrame:
    """Return each crop's ``trials`` count, predictor ``means`` and per-predictor ``fit`` statistics."""
    variables = [*predictors, "yield"]

    def fit_from_covariance(
        upper_triangle: list[float],
    ) -> list[tuple[str, float, float, float]]:
        covariance = np.zeros((len(variables), len(variables)))
        covariance[np.triu_indices(len(variables))] = upper_triangle
        covariance += np.triu(covariance, 1).T
        stddevs = np.sqrt(covariance.diagonal())
        if not np.isfinite(covariance).all() or stddevs.min() < TOLERANCE:
            return []
        correlation = covariance / np.outer(stddevs, stddevs)
        predictor_corr = correlation[:-1, :-1]
        yield_corr = correlation[:-1, -1]
        if np.linalg.eigvalsh(predictor_corr)[0] < _COLLINEARITY_THRESHOLD:
            return []
        coefficients = np.linalg.solve(predictor_corr, yield_corr)
        slopes = coefficients * stddevs[-1] / stddevs[:-1]
        r_squared = coefficients @ yield_corr
        return list(zip(predictors, coefficients, slopes, itertools.repeat(r_squared)))

    @F.arrow_udf(from_arrow_type(_FIT_TYPE))
    def fit_crops(covariances: pa.Array) -> pa.Array:
        return pa.array(map(fit_from_covariance, covariances.to_pylist()), _FIT_TYPE)

    variable_pairs = itertools.combinations_with_replacement(variables, 2)
    return (
        profiles.groupBy("crop")
        .agg(
            F.count("*").alias("trials"),
            F.array(*map(F.avg, predictors)).alias("means"),
            F.array(*itertools.starmap(F.covar_pop, variable_pairs)).alias(
                "covariances"
            ),
        )
        .where(F.col("trials") >= min_trials)
        .select("crop", "trials", "means", fit_crops("covariances").alias("fit"))
    )
