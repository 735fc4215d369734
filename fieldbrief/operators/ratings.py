"""Rate values using a lookup table of bands, with bounds and labels per page and metric."""

import math
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbrief.domain import NUTRIENTS, SOIL_PAGE
from fieldbrief.functions.columns import record
from fieldbrief.functions.text import strip
from fieldbrief.operators.records import (
    RATING_SCORE_KEY,
    parse_page_objects,
    get_rating_score,
)
from fieldbrief.operators.skew import join_lookup
from fieldbrief.sources.store import materialized

NO_RATING = "No Rating"
PAGE_METRIC_KEYS = ["page", "metric"]

# Maximum number of ranges that a value is compared with in one join.
FAN_OUT = 32

_BAND_TYPE = pa.struct(
    {
        "page": pa.int32(),
        "metric": pa.string(),
        "lo": pa.float64(),
        "hi": pa.float64(),
        "label": pa.string(),
    }
)


class Band(NamedTuple):
    """A label for the half-open interval ``[lo, hi)``. A bound of None means unbounded."""

    page: int
    metric: str
    lo: float | None
    hi: float | None
    label: str


def build_scale_table(spark: SparkSession, bands: Iterable[Band]) -> DataFrame:
    """Create the input DataFrame for :class:`RatingScale` from a small collection of bands."""
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(map(tuple, bands), _BAND_TYPE))
    )


def build_soil_score_bands(
    medium_from: float = 3.0, high_from: float = 4.0
) -> list[Band]:
    """Build fertility score bands using the same thresholds for every nutrient."""
    levels = [
        (None, medium_from, "Low"),
        (medium_from, high_from, "Medium"),
        (max(medium_from, high_from), None, "High"),
    ]
    keys = [RATING_SCORE_KEY % nutrient for nutrient in NUTRIENTS]
    return [Band(SOIL_PAGE, key, *level) for key in keys for level in levels]


class RatingScale:
    """A validated table with the columns of :class:`Band`, in any order and of any size.

    A band with an empty range or a null page, metric or label is rejected individually. Overlapping
    bands, including duplicates, are rejected and invalidate the scale for their page and metric.
    """

    def __init__(self, bands: DataFrame, fan_out: int = FAN_OUT):
        self._fan_out = fan_out
        self._bands = materialized(_validate_bands(bands))

    @property
    def rejects(self) -> DataFrame:
        """The rejected bands, with the ``reason``: ``incomplete``, ``empty`` or ``overlap``."""
        return self._bands.filter("reason IS NOT NULL").select(*Band._fields, "reason")

    def on_its_pages(self, page_records: DataFrame) -> DataFrame:
        """Filter records to the pages that the scale covers, to avoid parsing the others."""
        return join_lookup(
            page_records, self._bands.select("page").distinct(), ["page"], "semi"
        )

    def rate(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``status`` and ``rating`` to rows with a trial, ``page``, ``metric`` and ``value``.

        The status is the first of ``bad_scale``, ``no_value``, ``no_band`` and ``ok`` that applies.
        Rows with no matching scale are dropped, or kept as ``no_scale`` with ``how="left"``.

        A metric's bands form a search tree with one range join per level. Up to ``fan_out`` bands
        need one join and a million need four by default. Each level is broadcast only if small.
        """
        scales = materialized(
            self._bands.groupBy(PAGE_METRIC_KEYS).agg(
                F.expr("bool_or(reason <=> 'overlap') AS _is_bad"),
                F.count("*").alias("_bands"),
            )
        )
        max_bands = scales.agg(F.max("_bands")).first()[0] or 1
        valid_bands = self._bands.filter("reason IS NULL")
        width = 1
        while width * self._fan_out < max_bands:
            width *= self._fan_out

        rows = join_lookup(values, scales, PAGE_METRIC_KEYS, how).withColumn(
            "_node", F.lit(0)
        )
        while width:
            rows = self._descend(rows, valid_bands, width)
            width = width // self._fan_out
        status = (
            F.when(F.col("_is_bad").isNull(), "no_scale")
            .when(F.col("_is_bad"), "bad_scale")
            .when(F.col("value").isNull(), "no_value")
            .when(F.col("_node").isNull(), "no_band")
            .otherwise("ok")
        )
        rating = F.when(status == "ok", F.col("_label")).otherwise(NO_RATING)
        return rows.select(
            *values.columns, status.alias("status"), rating.alias("rating")
        )

    def _descend(self, rows: DataFrame, bands: DataFrame, width: int) -> DataFrame:
        """Advance ``_node`` to the child, spanning ``width`` bands, that contains the value."""
        children = bands.selectExpr(
            *PAGE_METRIC_KEYS,
            f"place div {width:d} AS _child",
            "_from",
            "_below",
            "label AS _label",
        )
        if width > 1:
            aggregates = [F.min("_from"), F.max("_below"), F.min("_label")]
            merged = children.groupBy(*PAGE_METRIC_KEYS, "_child").agg(*aggregates)
            children = materialized(merged.toDF(*children.columns))
        children = children.withColumn("_node", F.expr(f"_child div {self._fan_out:d}"))
        in_range = F.expr("_from <= value AND value < _below")
        joined = join_lookup(
            rows.drop("_label"),
            children,
            [*PAGE_METRIC_KEYS, "_node"],
            "left",
            in_range,
        )
        return joined.withColumn("_node", F.col("_child")).drop(
            "_child", "_from", "_below"
        )


def label_ratings(page_records: DataFrame, scale: RatingScale) -> DataFrame:
    """Rate each soil score using the scale and compare the result with the laboratory's rating."""
    nutrient_structs = (
        record(
            nutrient=F.lit(nutrient),
            page=F.lit(SOIL_PAGE),
            metric=F.lit(RATING_SCORE_KEY % nutrient),
            value=get_rating_score(nutrient),
            lab_rating=strip(F.col("members")[f"Overall {nutrient} Rating Text"]),
        )
        for nutrient in NUTRIENTS
    )
    scores = parse_page_objects(page_records, SOIL_PAGE).select(
        "trial_id", F.inline(F.array(*nutrient_structs))
    )
    return (
        scale.rate(scores, "left")
        .selectExpr("trial_id", "nutrient", "value AS score", "rating", "lab_rating")
        .withColumn("agrees", F.expr("lab_rating <=> rating"))
    )


def _validate_bands(bands: DataFrame) -> DataFrame:
    """Add each band's rejection ``reason`` and ``place``, its ascending index within its metric.

    In that order, a band overlaps if an earlier band ends after it starts, or if it ends after the
    next band starts.
    """
    validation_error = F.expr(
        """CASE WHEN page IS NULL OR metric IS NULL OR label IS NULL THEN 'incomplete'
                WHEN _from >= _below OR isnan(_below) THEN 'empty' END"""
    )
    window = Window.partitionBy(*PAGE_METRIC_KEYS, "fault").orderBy(
        "_from", "_below", "label"
    )
    max_previous_end = F.max("_below").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end > F.col("_from")) | (
        F.lead("_from").over(window) < F.col("_below")
    )
    return (
        bands.select(
            *Band._fields,
            F.coalesce(F.col("lo").cast("double"), F.lit(-math.inf)).alias("_from"),
            F.coalesce(F.col("hi").cast("double"), F.lit(math.inf)).alias("_below"),
        )
        .withColumn("fault", validation_error)
        .withColumn("place", F.row_number().over(window) - 1)
        .withColumn("reason", F.coalesce("fault", F.when(overlaps, "overlap")))
    )
