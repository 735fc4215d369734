"""Forecast plot yield from pre-harvest features."""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.functions.text import fold_ascii_case
from fieldbrief.operators.readings import deduplicate_readings, list_metrics, reading
from fieldbrief.operators.skew import broadcast_if_small, join_groups
from fieldbrief.session import checkpoint_df
from fieldbrief.sources.store import StoredTable, VersionedFolder, materialized

HARVEST_METRICS = ("yield", "moisture")

_CATEGORICAL_COLUMNS = ["state", "product", "regime_label"]

# Readings outside these multiples of the crop baseline are data entry errors, e.g. a misplaced decimal point.
_PLAUSIBLE_RATIO_RANGE = (0.2, 4.0)


def prepare_forecast_inputs(plots: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Return deduplicated plots with their ``actual_yield`` and a ``held_out`` flag.

    The split is by trial to avoid leakage, because plots in the same field are highly correlated.
    """
    in_season_metrics = [
        metric for metric in list_metrics(plots) if metric not in HARVEST_METRICS
    ]
    return checkpoint_df(
        deduplicate_readings(
            plots,
            ["trial_id", "crop", *_CATEGORICAL_COLUMNS],
            [*in_season_metrics, "yield"],
        )
        .withColumnRenamed(reading("yield"), "actual_yield")
        .withColumn("held_out", F.col("trial_id") % holdout_modulus == 0)
        .withColumns(
            {"crop_as_written": F.col("crop"), "crop": fold_ascii_case(F.trim("crop"))}
        )
    )


@dataclass(frozen=True)
class YieldForecast:
    """A ridge regression of plot yield on readings, both normalized by per-crop baselines.

    Normalization lets all crops share one model. ``levels`` holds one baseline row per crop, plus
    a fallback row with a null crop for unseen crops.
    """

    levels: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, inputs: DataFrame) -> "YieldForecast | None":
        """Train on the harvested plots that are not held out; return ``None`` if there are none.

        Each arm is averaged into one training example so that a gridded field cannot dominate the fit.
        """
        train_df = inputs.filter("NOT held_out AND actual_yield IS NOT NULL")
        baselines = materialized(_compute_crop_baselines(train_df))
        if baselines.isEmpty():
            return None
        deviation_sql = "coalesce(try_divide(actual_yield - mean_yield, scale), 0)"
        aggs = [
            F.avg(name).alias(name) for name in map(reading, list_metrics(train_df))
        ]
        aggs.append(F.expr(f"avg(greatest(-1, least(1, {deviation_sql}))) AS label"))
        arms = checkpoint_df(
            _normalize_readings(train_df, baselines)
            .groupBy("trial_id", *_CATEGORICAL_COLUMNS)
            .agg(*aggs)
        )
        ridge = LinearRegression(regParam=1e-3, solver="normal")
        return cls(baselines, ridge.fit(_with_features(arms)))

    def save(self, path: str) -> None:
        """Save the model to ``path``, replacing any previously saved model."""
        spark = self.levels.sparkSession
        with VersionedFolder(spark, path).new_version() as version_dir:
            StoredTable(spark, f"{version_dir}/levels").write(self.levels)
            self.regression.save(f"{version_dir}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "YieldForecast":
        """Load the latest model saved at ``path``."""
        version_dir = VersionedFolder(spark, path).latest_path()
        baselines = StoredTable(spark, f"{version_dir}/levels").read()
        return cls(baselines, LinearRegressionModel.load(f"{version_dir}/regression"))

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Return each plot's ``predicted_yield``, which is finite even with missing readings or unseen categories."""
        return self.regression.transform(
            _with_features(_normalize_readings(inputs, self.levels))
        ).selectExpr(
            "plot_id",
            "trial_id",
            "held_out",
            "actual_yield",
            "mean_yield + scale * prediction AS predicted_yield",
            "crop_as_written AS crop",
        )


def compute_holdout_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout RMSE of the model and of a crop-mean baseline.

    The baseline matches crop names exactly and falls back to the overall mean for unseen crops.
    """
    harvested_df = predictions.filter("actual_yield IS NOT NULL")
    train_df = harvested_df.filter("NOT held_out")
    crop_means = train_df.groupBy("crop").agg(F.avg("actual_yield").alias("crop_mean"))
    baseline = F.coalesce("crop_mean", train_df.agg(F.avg("actual_yield")).scalar())
    holdout_df = join_groups(
        harvested_df.filter("held_out"),
        crop_means,
        ["crop"],
        "left",
        spread_by="plot_id",
    )
    return holdout_df.withColumn("baseline_yield", baseline).selectExpr(
        "count(*) AS plots",
        "sqrt(avg(pow(predicted_yield - actual_yield, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline_yield - actual_yield, 2))) AS baseline_rmse",
    )


def _compute_crop_baselines(train_df: DataFrame) -> DataFrame:
    """Compute per-crop and overall baselines.

    Readings use the geometric mean, which is insensitive to occasional order-of-magnitude errors.
    """
    geometric_means = (
        F.exp(F.avg(F.ln(reading(m)))).alias(f"typical_{m}")
        for m in list_metrics(train_df)
    )
    baselines = train_df.rollup("crop").agg(
        F.avg("actual_yield").alias("mean_yield"),
        F.avg(F.abs("actual_yield")).alias("scale"),
        *geometric_means,
    )
    return baselines.filter("crop IS NOT NULL OR grouping(crop) = 1")


def _normalize_readings(inputs: DataFrame, baselines: DataFrame) -> DataFrame:
    """Replace each reading with its relative deviation from the crop baseline, or 0 if missing or implausible."""

    def normalize_metric(metric: str) -> Column:
        ratio = F.try_divide(reading(metric), f"typical_{metric}")
        return F.when(ratio.between(*_PLAUSIBLE_RATIO_RANGE), ratio - 1).otherwise(0.0)

    overall_baseline = baselines.filter("crop IS NULL").first().asDict()
    return (
        inputs.join(broadcast_if_small(baselines), "crop", "left")
        .fillna(
            {
                name: value
                for name, value in overall_baseline.items()
                if value is not None
            }
        )
        .withColumns(
            {
                reading(metric): normalize_metric(metric)
                for metric in list_metrics(inputs)
            }
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=256, inputCols=_CATEGORICAL_COLUMNS, outputCol="labels"
    )
    feature_cols = [*map(reading, list_metrics(df)), "labels"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(hasher.transform(df))
