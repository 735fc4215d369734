"""Normalize nitrogen regime aliases to their canonical names.

Aliases come from the ``regime_aliases`` table, which can be of any size, and are resolved with a
join. A list known to be small can be passed as a mapping instead, which is inlined into the query
plan and avoids the join. Both produce the same results.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.functions.columns import evaluate_once, translate
from fieldbrief.operators.skew import join_lookup

Regimes = Mapping[str, str] | DataFrame


def filter_regime_aliases(regimes: Regimes, regime: str) -> Regimes:
    """Return the aliases of the given regime."""
    if isinstance(regimes, DataFrame):
        return regimes.filter(F.col("regime") == regime)
    return {label: name for label, name in regimes.items() if name == regime}


def with_regime(df: DataFrame, regimes: Regimes) -> DataFrame:
    """Keep the rows whose ``regime_label`` is a known alias, and add the canonical ``regime``."""
    if isinstance(regimes, DataFrame):
        aliases = regimes.select("regime_label", "regime")
        return join_lookup(df, aliases, ["regime_label"])
    matched = df.filter(F.col("regime_label").isin(*regimes))
    return matched.withColumn("regime", translate("regime_label", regimes))


def with_arms(entries: DataFrame, regimes: Regimes) -> DataFrame:
    """Parse ``<product>: <label>[_<metric>]`` keys, using the longest matching known label.

    Adds ``product``, ``regime_label``, ``arm_metric`` (empty if the key has no metric) and
    ``regime``. All four are null for any other key. ``entries`` must not contain duplicate rows.
    """
    match_arm = (
        _match_arm_by_join if isinstance(regimes, DataFrame) else _match_arm_by_regex
    )
    return match_arm(entries, regimes).selectExpr(
        *entries.columns,
        "substring_index(_arm, ':', 1) AS product",
        "regime_label",
        "substr(record_key, length(_arm) + 2) AS arm_metric",
        "regime",
    )


def _match_arm_by_regex(entries: DataFrame, regimes: Mapping[str, str]) -> DataFrame:
    labels = "|".join(
        re.escape(label) for label in sorted(regimes, key=len, reverse=True)
    )
    pattern = rf"(?s)^[^:]++: (?:{labels if regimes else '(?!)'})(?=_.|\z)"
    return (
        entries.withColumn("_arm", F.regexp_substr("record_key", F.lit(pattern)))
        .withColumn("regime_label", F.expr("substr(_arm, instr(_arm, ':') + 2)"))
        .withColumn("regime", translate("regime_label", regimes))
    )


def _match_arm_by_join(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find the longest prefix match by joining each key's candidate labels to the alias table.

    The cost scales with the number of underscores in the keys, not with the number of aliases.
    """
    key_suffix = F.when(
        F.col("record_key").rlike("^[^:]++: "),
        F.expr("substr(record_key, instr(record_key, ':') + 2)"),
    )
    candidates = entries.withColumn(
        "regime_label", F.explode_outer(_candidate_labels(key_suffix))
    )
    matched_alias = F.when(
        F.col("regime").isNotNull(), F.struct("regime_label", "regime")
    )
    return (
        join_lookup(
            candidates,
            aliases.select("regime_label", "regime"),
            ["regime_label"],
            "left",
        )
        .groupBy(entries.columns)
        .agg(F.max(matched_alias).alias("_longest"))
        .select(*entries.columns, "_longest.*")
        .withColumn(
            "_arm",
            F.expr("substring_index(record_key, ':', 1) || ': ' || regime_label"),
        )
    )


def _candidate_labels(key_suffix: Column) -> Column:
    """Return the prefix before each non-trailing underscore, plus the full string."""

    def build_prefixes(parts: Column) -> Column:
        return F.transform(
            parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "_")
        )

    return evaluate_once(F.split(key_suffix, r"(?s)_(?=.)"), build_prefixes)
