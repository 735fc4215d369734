"""Tests for rating values against a user-supplied table of bands."""

import math
import random
from itertools import pairwise

import pytest

from fieldbrief.operators import skew
from fieldbrief.operators.ratings import NO_RATING, Band, RatingScale, build_scale_table
from fieldbrief.plans import records
from fieldbrief.sources.store import StoredTable
from tests.builders import record
from tests.compare import assert_rows_equal, collect_rows


def test_invalid_scale_affects_only_its_own_page_and_metric(spark, source_of, output):
    bands = [
        Band(3, "pH", 6, 7.5, "Neutral"),
        Band(3, "pH", None, 6, "Acid"),
        Band(3, "pH", 7, 7, "Nothing"),
        Band(3, "pH", 0, math.nan, "Unbounded"),
        Band(3, "pH", 0, 14, None),
        Band(4, "pH", 0, 14, "Any"),
        Band(4, "pH", 1, 2, "Inside"),
        Band(4, "pH", 3, 4, "Inside too"),
        Band(4, "pH", 14, None, "Beside"),
        *[Band(4, "N%", 0, 5, "Twice")] * 2,
    ]
    values = [5.99, " 6", 7.5, "N/A"]
    soil_records = [
        record(n, 3, {"pH": value, "OM": 2}) for n, value in enumerate(values)
    ]
    source = source_of(
        page_records=[*soil_records, record(0, 4, {"pH": 20, "N%": None})]
    )
    rated_df = records.apply_rating_scales(
        spark, source, output, build_scale_table(spark, bands)
    )
    assert_rows_equal(
        rated_df.select("page", "metric", "value", "status", "rating"),
        [
            (3, "pH", 5.99, "ok", "Acid"),
            (3, "pH", 6, "ok", "Neutral"),
            (3, "pH", 7.5, "no_band", NO_RATING),
            (3, "pH", None, "no_value", NO_RATING),
            (4, "pH", 20, "bad_scale", NO_RATING),
            (4, "N%", None, "bad_scale", NO_RATING),
        ],
    )
    assert_rows_equal(
        StoredTable(spark, f"{output}/rejects").read().select("label", "reason"),
        [("Nothing", "empty"), ("Unbounded", "empty"), (None, "incomplete")]
        + [
            (label, "overlap")
            for label in ("Any", "Inside", "Inside too", "Twice", "Twice")
        ],
    )


@pytest.mark.parametrize(
    "fan_out, broadcast_bytes", [(32, skew.MAX_BROADCAST_BYTES), (7, 0)]
)
def test_rating_with_hundreds_of_bands_matches_linear_search(
    spark, monkeypatch, fan_out, broadcast_bytes
):
    rng = random.Random(2)
    bands = [
        Band(3, metric, lo, hi, f"{metric} from {lo}")
        for metric, count in {"fine": 330, "coarse": 4}.items()
        for lo, hi in pairwise(
            [None, *sorted({rng.randrange(900) for _ in range(count)}), None]
        )
        if rng.random() < 0.9
    ]
    rng.shuffle(bands)
    metric_expr = "explode(array('fine', 'coarse')) AS metric"
    values_df = spark.range(-2, 1_804).selectExpr(
        "id AS trial_id", "3 AS page", metric_expr, "id / 2 AS value"
    )

    def find_label(metric: str, value: float) -> str:
        matching_labels = (
            band.label
            for band in bands
            if band.metric == metric and (band.lo is None or band.lo <= value)
            if band.hi is None or value < band.hi
        )
        return next(matching_labels, NO_RATING)

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rated_df = RatingScale(build_scale_table(spark, bands), fan_out).rate(values_df)
    expected = [
        (*row, find_label(*row)) for row in collect_rows(values_df, "metric", "value")
    ]
    assert_rows_equal(rated_df.select("metric", "value", "rating"), expected)


def test_each_nutrient_can_have_its_own_bands(spark, source_of, output):
    soil = {f"Overall {nutrient} Rating Score": 3 for nutrient in "NPK"}
    soil |= {"Overall N Rating Text": " Medium", "Overall P Rating Text": "Ample"}
    source = source_of(page_records=[record(1, 3, soil)])

    def collect_ratings(**options) -> list[tuple]:
        rated_df = records.label_ratings(spark, source, **options)
        return [
            row[1:]
            for row in sorted(collect_rows(rated_df, "nutrient", "rating", "agrees"))
        ]

    unrated = (NO_RATING, False)
    assert collect_ratings() == [
        ("Medium", False),
        ("Medium", True),
        ("Medium", False),
        unrated,
    ]
    custom_bands = [Band(3, "Overall N Rating Score", None, 3.5, "Short")]
    custom_bands += [Band(3, "Overall P Rating Score", 2, None, "Ample")]
    build_scale_table(spark, custom_bands).write.parquet(output)
    assert collect_ratings(scale=output) == [
        unrated,
        ("Short", False),
        ("Ample", True),
        unrated,
    ]
    with pytest.raises(ValueError, match="'Overall P Rating Score' overlap"):
        collect_ratings(
            scale=build_scale_table(
                spark, [*custom_bands, custom_bands[1]._replace(lo=9)]
            )
        )


def test_empty_scale_returns_no_rows(spark, source_of):
    source = source_of(page_records=[record(1, 3, {"pH": 6})])
    assert records.apply_rating_scales(
        spark, source, scale=build_scale_table(spark, [])
    ).isEmpty()
