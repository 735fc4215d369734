"""Pivot typed facts back into flat JSON records or into a wide table.

These pivots are the inverse of :func:`fieldbrief.operators.records.extract_page_facts`, and
``facts`` has that function's output schema. Both shuffle once, by trial.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import (
    FULL_REGIME,
    HARVEST_PAGE,
    REDUCED_REGIME,
    REPLICATE_PREFIX,
    TRIAL_PAGE_KEYS,
)
from fieldbrief.functions.columns import translate
from fieldbrief.functions.numeric import snap_to_zero, finite_or_null
from fieldbrief.operators.records import METRIC_ALIASES

# Default regime labels used in arm keys, and per-page overrides.
REGIME_LABELS = {FULL_REGIME: "100%N", REDUCED_REGIME: "100%N -BMP"}
PAGE_REGIME_LABELS = {
    HARVEST_PAGE: {FULL_REGIME: "N 100%", REDUCED_REGIME: "N Reduced"}
}


def record_key() -> Column:
    """Build a fact's record key, which is null for an arm whose regime has no label."""
    label_overrides = (
        F.when(F.col("page") == page, translate("regime", page_labels))
        for page, page_labels in PAGE_REGIME_LABELS.items()
    )
    label = F.coalesce(*label_overrides, translate("regime", REGIME_LABELS))
    suffix = F.concat(F.lit("_"), "metric")
    arm_suffix = F.when(F.col("metric") == METRIC_ALIASES[""], "").otherwise(suffix)
    replicate_key = F.concat(
        F.lit(REPLICATE_PREFIX), F.col("replicate_no").cast("string"), suffix
    )
    arm_key = F.concat("product", F.lit(": "), label, arm_suffix)
    return F.when(F.col("product").isNotNull(), arm_key).otherwise(
        F.coalesce(replicate_key, "metric")
    )


def pivot_records(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build ``record_json``, sorted ``record_keys`` and any ``extra_aggs`` per trial and page.

    Each key maps to its fact's unrounded ``value``, falling back to ``text_value`` and then null.
    Numbers with the same key, as when a record spelled an arm in two ways, are averaged. Facts with
    a null :func:`record_key` are dropped.
    """

    def to_json_entry(value_col: str) -> Column:
        return F.to_json(F.create_map("record_key", value_col))

    entry_json = F.when(F.col("value").isNotNull(), to_json_entry("value")).otherwise(
        to_json_entry("text_value")
    )
    return (
        facts.select(
            *TRIAL_PAGE_KEYS, record_key().alias("record_key"), "value", "text_value"
        )
        .filter("record_key IS NOT NULL")
        .repartition(*TRIAL_PAGE_KEYS)
        .groupBy(*TRIAL_PAGE_KEYS, "record_key")
        .agg(
            finite_or_null(F.avg("value")).alias("value"),
            F.min("text_value").alias("text_value"),
        )
        .withColumn("member", F.regexp_extract(entry_json, r"(?s)^\{(.*)\}\z", 1))
        .groupBy(TRIAL_PAGE_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("record_key", "member"))).alias("all"),
            *extra_aggs,
        )
        .withColumn("record_json", F.expr("'{' || array_join(all.member, ',') || '}'"))
        .withColumn("record_keys", F.col("all.record_key"))
        .drop("all")
    )


def explode_typed_members(records: DataFrame) -> DataFrame:
    """Explode records to one row per key, with numbers in ``value`` and strings in ``text_value``."""
    members = F.explode(F.from_json("record_json", "map<string, variant>"))
    is_text = F.schema_of_variant("member") == "STRING"
    return records.select(
        *TRIAL_PAGE_KEYS, members.alias("record_key", "member")
    ).select(
        *TRIAL_PAGE_KEYS,
        "record_key",
        F.when(~is_text, F.col("member").cast("string").try_cast("double")).alias(
            "value"
        ),
        F.when(is_text, F.col("member").cast("string")).alias("text_value"),
    )


def pivot_wide(
    facts: DataFrame, keys: Sequence[str], columns: Mapping[str, tuple[int, str]]
) -> DataFrame:
    """Pivot facts to one row per ``keys`` value, averaging one (page, metric) into each of ``columns``.

    Cells with no numeric value are null. A row is kept even if none of its facts maps to a column.
    """
    if len(set(columns.values())) < len(columns):
        raise ValueError("Two columns name the same page and metric.")
    column_names = {
        f"{page} {metric}": name for name, (page, metric) in columns.items()
    }
    pivot_col = translate(F.concat_ws(" ", "page", "metric"), column_names).alias(
        "cell"
    )
    long_df = facts.select(*keys, pivot_col, "value").repartition(*keys)
    wide_df = long_df.groupBy(*keys).pivot("cell", list(columns)).avg("value")
    return wide_df.withColumns({name: snap_to_zero(name) for name in columns})
