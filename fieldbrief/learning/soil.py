"""Soil profiles: the feature vectors used for nearest-neighbour search and clustering of trials."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import SOIL_PAGE
from fieldbrief.functions.jsontext import get_json_number
from fieldbrief.operators.records import parse_page_objects
from fieldbrief.session import checkpoint_df

# Maps each feature column to its JSON key on the soil page.
SOIL_KEYS = {
    "cec": "CEC (meq/100g)",
    "organic_matter": "OM (%)",
    "ph": "pH",
    "phosphorus": "Bray P (ppm)",
    "potassium": "Potassium (K) (ppm)",
}
SOIL_FEATURES = list(SOIL_KEYS)


@dataclass(frozen=True)
class SoilProfiles:
    """``count`` rows of ``trial_id`` and ``SOIL_FEATURES``, standardized to mean 0 and variance 1."""

    rows: DataFrame
    count: int


def build_soil_profiles(page_records: DataFrame) -> SoilProfiles:
    """Build a standardized profile for each trial with no missing features; constant features become 0."""
    feature_cols = (
        get_json_number("members", key).alias(name) for name, key in SOIL_KEYS.items()
    )
    soil_records = parse_page_objects(page_records, SOIL_PAGE)
    features_df = checkpoint_df(soil_records.select("trial_id", *feature_cols)).dropna()
    stat_aggs = (F.struct(F.avg(name), F.stddev_pop(name)) for name in SOIL_FEATURES)
    count, *feature_stats = features_df.agg(F.count("*"), *stat_aggs).first()
    standardized_cols = (
        ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(SOIL_FEATURES, feature_stats)
    )
    return SoilProfiles(features_df.select("trial_id", *standardized_cols), count)
