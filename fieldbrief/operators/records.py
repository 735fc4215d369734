"""Parse versioned JSON page records into typed facts.

A record is a flat JSON object whose keys encode treatments (``NTC: 100%N_N_Percent``) and soil
replicate numbers. Facts use long format, where a new product or metric adds rows rather than
columns, so the same operators work for all pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.domain import (
    ARM_KEYS,
    REPLICATE_PREFIX,
    SETUP_PAGE,
    SOIL_REPLICATES_PAGE,
    SOIL_TEST_DATE_KEY,
    TRIAL_PAGE_KEYS,
)
from fieldbrief.functions.agronomy import is_control
from fieldbrief.functions.columns import select_non_null, translate
from fieldbrief.functions.dates import parse_numeric_date, parse_long_date
from fieldbrief.functions.jsontext import get_json_number, parse_json_map
from fieldbrief.functions.numeric import parse_number
from fieldbrief.functions.text import strip
from fieldbrief.operators.regimes import Regimes, with_arms

# Sentinel strings that laboratories use for missing values.
MISSING_MARKERS = ("", "N/A", "No Rating")

# Maps raw arm metric names to canonical ones. Stand counts have no metric name in the records.
METRIC_ALIASES = {"": "stand", "yeild": "yield"}

# Record keys whose values are date strings, by page.
DATE_KEYS = {
    SETUP_PAGE: ("experiment__planting_date", "experiment__fertilizer_reduction_dates"),
    SOIL_REPLICATES_PAGE: (SOIL_TEST_DATE_KEY, "Results Received"),
}

RATING_SCORE_KEY = "Overall %s Rating Score"

_REPLICATE_KEY_PATTERN = rf"(?s)^{REPLICATE_PREFIX}([1-9][0-9]{{0,8}})_(.+)"


def get_current_records(
    page_records: DataFrame, keys: Sequence[str] = TRIAL_PAGE_KEYS
) -> DataFrame:
    """Return the latest version (highest ``record_id``) for each trial and page.

    Partial aggregation drops most superseded and duplicate versions before the shuffle.
    """
    value_columns = [
        name for name in page_records.columns if name not in {*keys, "record_id"}
    ]
    return page_records.groupBy(*keys).agg(
        F.max("record_id").alias("record_id"),
        *(F.max_by(name, "record_id").alias(name) for name in value_columns),
    )


def parse_page_objects(page_records: DataFrame, page: int) -> DataFrame:
    """Parse each trial's current record for a page into ``members``, if it is a JSON object.

    The result is partitioned by trial, so downstream per-trial operations need no shuffle.
    """
    current = get_current_records(
        page_records.filter(F.col("page") == page), ["trial_id"]
    )
    members = select_non_null(parse_json_map("record_json"))
    return current.select("trial_id", members.alias("members"))


def record_entries(page_records: DataFrame) -> DataFrame:
    """Explode each current record into one row of ``record_key`` and ``raw`` text per member."""
    entries = F.explode(parse_json_map("record_json")).alias("record_key", "raw")
    return get_current_records(page_records).select(*TRIAL_PAGE_KEYS, entries)


def with_measures(entries: DataFrame) -> DataFrame:
    """Parse ``raw`` into a numeric ``value``; ``parse_status`` is number, missing or text."""
    status = (
        F.when(F.col("value").isNotNull(), "number")
        .when(F.col("raw").isNull() | strip("raw").isin(*MISSING_MARKERS), "missing")
        .otherwise("text")
    )
    return (
        entries.withColumn("value", parse_number("raw"))
        .withColumn("parse_status", status)
        .withColumn("text_value", F.when(F.col("parse_status") == "text", strip("raw")))
    )


def extract_page_facts(page_records: DataFrame, regimes: Regimes) -> DataFrame:
    """Extract one typed fact per key of every current record, with its arm or replicate, if any."""
    is_replicate = F.col("product").isNull() & F.col("record_key").rlike(
        _REPLICATE_KEY_PATTERN
    )

    def extract_replicate_part(group: int) -> Column:
        return F.when(
            is_replicate, F.regexp_extract("record_key", _REPLICATE_KEY_PATTERN, group)
        )

    metric = F.coalesce(
        translate("arm_metric", METRIC_ALIASES),
        "arm_metric",
        extract_replicate_part(2),
        "record_key",
    )
    return with_measures(with_arms(record_entries(page_records), regimes)).select(
        *TRIAL_PAGE_KEYS,
        "record_key",
        "product",
        "regime",
        extract_replicate_part(1).cast("int").alias("replicate_no"),
        metric.alias("metric"),
        "value",
        "text_value",
        "parse_status",
        "raw",
    )


def filter_arm_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that belong to a treatment arm."""
    return facts.filter("product IS NOT NULL").drop("replicate_no")


def extract_replicate_facts(facts: DataFrame) -> DataFrame:
    """Return the measurements of numbered replicates, each with its replicate's laboratory ID."""
    is_id = F.col("metric") == "ID"
    lab_id = F.when(is_id & (F.col("parse_status") != "missing"), strip("raw"))
    replicate_keys = [*TRIAL_PAGE_KEYS, "replicate_no"]
    return (
        facts.filter("replicate_no IS NOT NULL")
        .withColumn(
            "replicate_id", F.max(lab_id).over(Window.partitionBy(replicate_keys))
        )
        .filter(~is_id)
        .select(*replicate_keys, "replicate_id", "metric", "value", "parse_status")
    )


def pivot_arm_values(
    page_records: DataFrame, regimes: Regimes, page: int, **metrics: str | Sequence[str]
) -> DataFrame:
    """Pivot a page's numeric values to one row per arm and one column per entry of ``metrics``.

    Each entry gives one or more aliases of an arm metric; values that map to the same cell are
    averaged. Keys that match no arm form a row with a null product, so every record is represented.
    """
    entries = parse_page_objects(page_records, page).select(
        "trial_id", F.explode_outer("members").alias("record_key", "raw")
    )
    arm_values = with_arms(entries, regimes).withColumn("value", parse_number("raw"))
    return arm_values.groupBy(ARM_KEYS).agg(
        *(
            F.avg(F.when(F.col("arm_metric").isin(aliases), F.col("value"))).alias(name)
            for name, aliases in metrics.items()
        )
    )


def list_treatment_arms(page_records: DataFrame, regimes: Regimes) -> DataFrame:
    """List each trial's arms across its pages, grouping regime aliases by canonical name."""
    arm_entries = with_arms(record_entries(page_records), regimes).filter(
        "product IS NOT NULL"
    )
    return (
        arm_entries.select(*ARM_KEYS, "page", "regime_label")
        .distinct()
        .groupBy(*ARM_KEYS, is_control().alias("is_control"))
        .agg(
            F.count_distinct("page").alias("pages"),
            F.min("page").alias("first_page"),
            F.size(F.collect_set("regime_label")).cast("long").alias("spellings"),
        )
    )


def measure_quality(facts: DataFrame) -> DataFrame:
    """Count numeric, missing and text values per page and metric."""
    count_columns = {"numbers": "number", "missing": "missing", "texts": "text"}
    row_number = F.row_number().over(
        Window.partitionBy(*TRIAL_PAGE_KEYS, "metric").orderBy("metric")
    )
    by_text = (
        facts.withColumn("is_trials_first", row_number == 1)
        .groupBy("page", "metric", "text_value")
        .agg(
            F.count_if("is_trials_first").alias("trials"),
            *(
                F.count_if(F.col("parse_status") == status).alias(name)
                for name, status in count_columns.items()
            ),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    text_mode_expr = (
        "min_by(text_value, (-texts, text_value)) FILTER (WHERE text_value IS NOT NULL)"
    )
    return by_text.groupBy("page", "metric").agg(
        *(F.sum(name).alias(name) for name in ["trials", *count_columns]),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.expr(text_mode_expr).alias("commonest_text"),
    )


def normalize_dates(page_records: DataFrame) -> DataFrame:
    """Parse the date strings in current records and report the source format of each."""
    is_date = F.lit(False)
    for page, keys in DATE_KEYS.items():
        is_date |= (F.col("page") == page) & F.col("record_key").isin(*keys)
    return (
        record_entries(page_records.filter(F.col("page").isin(*DATE_KEYS)))
        .filter(is_date)
        .withColumn("text", strip("raw"))
        .withColumns(
            {"numeric": parse_numeric_date("text"), "written": parse_long_date("text")}
        )
        .selectExpr(
            *TRIAL_PAGE_KEYS,
            "record_key",
            "nvl2(numeric, 'numeric', nvl2(written, 'written', 'none')) AS date_form",
            "coalesce(numeric, written) AS parsed_date",
        )
    )


def get_rating_score(nutrient: str) -> Column:
    """Extract a nutrient's fertility score from the ``members`` of a soil page."""
    return get_json_number("members", RATING_SCORE_KEY % nutrient)
