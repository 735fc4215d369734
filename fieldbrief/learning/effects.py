"""Treatment effects across the trial network, adjusted for differences between fields.

Each arm's yield is modelled as a trial fixed effect plus a treatment effect. Subtracting the trial
mean removes the fixed effects, and trials with the same *design* (set of treatments) can then be
pooled, so the problem size scales with the number of designs rather than the number of trials.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import CONTROL_PRODUCT, FULL_REGIME
from fieldbrief.functions.numeric import snap_to_zero
from fieldbrief.operators.readings import get_trial_crops
from fieldbrief.operators.skew import join_groups
from fieldbrief.session import checkpoint_df
from fieldbrief.sources.store import materialized

_TREATMENT_KEYS = ["product", "regime"]
_EFFECTS_SCHEMA = (
    "crop string, product string, regime string, trials bigint, effect double"
)

# Stop iterating once the squared residual falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-28

# Takes one value per treatment and returns, per treatment, the sum of the means of its trials.
TrialMeansOperator = Callable[[np.ndarray], np.ndarray]


def estimate_adjusted_effects(
    arm_yields: DataFrame, trials: DataFrame, max_task_rows: int = 1_000_000
) -> DataFrame:
    """Estimate the least-squares ``effect`` per crop and treatment, relative to the full-rate control.

    Only treatments connected to the control through shared trials can be estimated. A crop whose
    pooled designs exceed ``max_task_rows`` rows uses a distributed version of the same solver, so
    neither its designs nor its treatments have to fit in a single process.
    """
    designs = checkpoint_df(
        _aggregate_by_design(arm_yields.join(get_trial_crops(trials), "trial_id"))
    )
    large_crop_counts = (
        designs.groupBy("crop").count().where(F.col("count") > max_task_rows)
    )
    large_crops = [row.crop for row in large_crop_counts.collect()]
    small_crop_designs = designs.where(~F.col("crop").isin(large_crops))
    effects = reduce(
        DataFrame.unionByName,
        (
            _fit_distributed(designs.where(F.col("crop") == crop))
            for crop in large_crops
        ),
        small_crop_designs.groupBy("crop").applyInPandas(_fit_in_task, _EFFECTS_SCHEMA),
    )
    return effects.withColumn("effect", snap_to_zero("effect", 1e-6))


def _aggregate_by_design(arms: DataFrame) -> DataFrame:
    """Count ``trials`` and sum the ``lift`` over the trial mean, per design and treatment."""
    by_trial = arms.groupBy("crop", "trial_id").agg(
        F.sort_array(F.collect_list(F.struct(*_TREATMENT_KEYS, "arm_mean"))).alias(
            "arms"
        ),
        F.avg("arm_mean").alias("level"),
    )
    design_hash = F.sha2(F.to_json(F.array("arms.product", "arms.regime")), 256)
    return (
        by_trial.withColumn("design", design_hash)
        .select("crop", "design", "level", F.inline("arms"))
        .groupBy("crop", "design", *_TREATMENT_KEYS)
        .agg(F.count("*").alias("trials"), F.expr("sum(arm_mean - level) AS lift"))
    )


def _fit_in_task(designs: pd.DataFrame) -> pd.DataFrame:
    by_treatment = designs.groupby(["crop", *_TREATMENT_KEYS])
    treatment_ids = by_treatment.ngroup().to_numpy()
    design_ids = pd.factorize(designs["design"])[0]
    weights = designs["trials"].to_numpy() / np.bincount(design_ids)[design_ids]

    def sum_trial_means(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            treatment_ids,
            weights * np.bincount(design_ids, values[treatment_ids])[design_ids],
        )

    return _solve_effects(
        by_treatment[["trials", "lift"]].sum().reset_index(), sum_trial_means
    )


def _solve_effects(
    treatments: pd.DataFrame, sum_trial_means: TrialMeansOperator
) -> pd.DataFrame:
    """Solve ``trials * effect - sum_trial_means(effect) = lift`` for treatments connected to the control."""
    trials = treatments["trials"].to_numpy()
    lift = treatments["lift"].to_numpy()
    is_control = (
        (treatments["product"] == CONTROL_PRODUCT)
        & (treatments["regime"] == FULL_REGIME)
    ).to_numpy()
    is_connected = is_control
    while not np.array_equal(
        is_reachable := sum_trial_means(is_connected * 1.0) > 0, is_connected
    ):
        is_connected = is_reachable

    is_free = is_connected & ~is_control
    effect = _conjugate_gradient(
        lambda values: is_free * (trials * values - sum_trial_means(values)),
        is_free * lift,
        trials,
    )
    return treatments.drop(columns="lift").assign(effect=effect)[is_connected]


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system to working precision (Hestenes and Stiefel, 1952)."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    error = residual @ direction
    tolerance = error * _CONVERGENCE_TOLERANCE
    while error > tolerance:
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        error, prev_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / prev_error * direction
    return solution


def _fit_distributed(designs: DataFrame) -> DataFrame:
    """Run the :func:`_solve_effects` algorithm for one crop, with vectors stored as DataFrame columns.

    Only scalar aggregates are collected to the driver.
    """
    trials, residual, direction, matvec_result = map(
        F.col, ("trials", "residual", "direction", "image")
    )
    is_free = (~_is_control()).cast("int")
    connected = join_groups(
        designs,
        _find_connected_treatments(designs),
        _TREATMENT_KEYS,
        spread_by="design",
    )
    connected = materialized(connected)
    state = connected.groupBy("crop", *_TREATMENT_KEYS).agg(
        F.sum(trials).alias("trials"), F.sum(is_free * F.col("lift")).alias("residual")
    )
    state = materialized(
        state.withColumns({"effect": F.lit(0.0), "direction": residual / trials})
    )

    error = _total(state, residual * residual / trials)
    tolerance = error * _CONVERGENCE_TOLERANCE
    while error > tolerance:
        state = state.join(
            _sum_trial_means(connected, state, "direction"), _TREATMENT_KEYS
        )
        state = state.withColumn(
            "image", is_free * (trials * direction - F.col("trial_means"))
        )
        state = materialized(state.drop("trial_means"))
        step_size = error / _total(state, direction * matvec_result)
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec_result,
            }
        )
        error, prev_error = _total(state, residual * residual / trials), error
        state = state.withColumn(
            "direction", residual / trials + error / prev_error * direction
        )
    return state.select("crop", *_TREATMENT_KEYS, "trials", "effect")


def _find_connected_treatments(designs: DataFrame) -> DataFrame:
    """Return the treatments reachable from the control through shared designs."""
    connected = materialized(
        designs.where(_is_control()).select(_TREATMENT_KEYS).distinct()
    )
    prev_count = 0
    while (count := connected.count()) > prev_count:
        reachable_designs = join_groups(
            designs, connected, _TREATMENT_KEYS, spread_by="design"
        ).select("design")
        neighbours = designs.join(reachable_designs, "design", "left_semi").select(
            _TREATMENT_KEYS
        )
        connected = materialized(neighbours.distinct())
        prev_count = count
    return connected


def _sum_trial_means(
    designs: DataFrame, treatments: DataFrame, value_col: str
) -> DataFrame:
    """Average ``value_col`` of ``treatments`` within each trial, then sum those means per treatment."""
    values = treatments.select(*_TREATMENT_KEYS, value_col)
    arms = join_groups(designs, values, _TREATMENT_KEYS, spread_by="design")
    design_means = arms.groupBy("design").agg(F.avg(value_col).alias("mean"))
    by_treatment = designs.join(design_means, "design").groupBy(_TREATMENT_KEYS)
    return by_treatment.agg(F.expr("sum(trials * mean) AS trial_means"))


def _is_control() -> Column:
    return (F.col("product") == CONTROL_PRODUCT) & (F.col("regime") == FULL_REGIME)


def _total(df: DataFrame, expr: Column) -> float:
    return df.agg(F.sum(expr)).first()[0] or 0.0
