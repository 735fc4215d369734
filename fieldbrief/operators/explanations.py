"""Compute per-trial yield explanations to include in the final report's prompt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.functions.numeric import format_two_decimals
from fieldbrief.learning.regression import compute_yield_contributions
from fieldbrief.operators.readings import arm_means
from fieldbrief.operators.regimes import Regimes
from fieldbrief.operators.skew import join_groups
from fieldbrief.operators.treatments import cut_effects, mean_replacement
from fieldbrief.session import checkpoint_df

EMPTY_LIST_TEXT = "none"


def build_explanations(
    plots: DataFrame, trials: DataFrame, regimes: Regimes
) -> DataFrame:
    """Return each trial's product nitrogen ``replacement`` values and yield ``drivers``.

    Both columns are semicolon-separated strings, estimated from all trials of the same crop. Each
    product is listed with the nitrogen it replaces across the trial network (lb/ac), and each
    driver with its contribution to this trial's yield (bu/ac).
    """
    effects = checkpoint_df(
        cut_effects(arm_means(plots, regimes, ["n_rate", "yield"]), trials)
    )
    replacement_means = mean_replacement(effects).select(
        "product", "crop", "n_replaced"
    )
    trial_products = join_groups(effects, replacement_means, ["product", "crop"])
    replacement = trial_products.groupBy("trial_id").agg(
        _format_entry_list("product", "n_replaced", "replacement")
    )
    contributions = compute_yield_contributions(plots, trials)
    drivers = contributions.groupBy("trial_id").agg(
        _format_entry_list("driver", "contribution", "drivers")
    )
    return checkpoint_df(replacement.join(drivers, "trial_id", "full"))


def with_explanation(joined_texts: DataFrame, explanations: DataFrame) -> DataFrame:
    """Append the trial's replacement and driver lines from :func:`build_explanations` to ``text``."""
    explanation_lines = F.format_string(
        "\nReplacement: %s\nDrivers: %s", "replacement", "drivers"
    )
    return (
        joined_texts.join(explanations, "trial_id", "left")
        .fillna(EMPTY_LIST_TEXT, ["replacement", "drivers"])
        .withColumn("text", F.concat("text", explanation_lines))
    )


def _format_entry_list(name_col: str, value_col: str, alias: str) -> Column:
    entry = F.concat(name_col, F.lit(" "), format_two_decimals(value_col))
    entries = F.collect_list(
        F.when(entry.isNotNull(), F.struct(name_col, entry.alias("entry")))
    )
    return F.nullif(
        F.array_join(F.sort_array(entries)["entry"], "; "), F.lit("")
    ).alias(alias)
