"""Aggregate the raw plot table into statistics per group and metric.

Readings stay in wide format until after aggregation, and only the results are unpivoted to one
row per metric. Unpivoting first would multiply the rows to hash and shuffle by ten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import ARM_KEYS, COHORT_KEYS
from fieldbrief.operators.regimes import Regimes, with_regime
from fieldbrief.sources.tables import READING_PREFIX

_KEY_COLUMN_RENAMES = {
    "plot__id": "plot_id",
    "experiment__id": "trial_id",
    "experiment__grower_full_name": "grower",
    "location__state": "state",
    "protocol__crop": "crop",
    "treatment__product": "product",
    "treatment__regime_label": "regime_label",
    "plot__loaded_at": "loaded_at",
}


def reading(metric: str) -> str:
    """Return the name of a metric's reading column."""
    return READING_PREFIX + metric


def list_metrics(plots: DataFrame) -> list[str]:
    """List the metrics that have a reading column in the table."""
    names = [name for name in plots.columns if name.startswith(READING_PREFIX)]
    return [name.removeprefix(READING_PREFIX) for name in names]


def rename_key_columns(plots: DataFrame) -> DataFrame:
    """Rename the plot table's key columns to match all other tables."""
    return plots.toDF(*(_KEY_COLUMN_RENAMES.get(name, name) for name in plots.columns))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns, using a filter that supports pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_cohort_rows(plots: DataFrame) -> DataFrame:
    """Return the plot rows that have both a state and a crop."""
    return filter_not_null(rename_key_columns(plots), COHORT_KEYS)


def filter_arm_rows(df: DataFrame, regimes: Regimes) -> DataFrame:
    """Keep the rows that have a product and a known ``regime_label``, and add their ``regime``."""
    return with_regime(filter_not_null(rename_key_columns(df), ["product"]), regimes)


def clean_readings(
    plots: DataFrame, keys: Sequence[str], metrics: Sequence[str] | None = None
) -> DataFrame:
    """Select ``plot_id``, ``keys`` and the readings, replacing NaN and infinities with null."""
    columns = [
        _quote_reading_column(metric) for metric in metrics or list_metrics(plots)
    ]
    reading_exprs = (
        f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}" for name in columns
    )
    return rename_key_columns(plots).selectExpr("plot_id", *keys, *reading_exprs)


def deduplicate_readings(
    plots: DataFrame, keys: Sequence[str], metrics: Sequence[str] | None = None
) -> DataFrame:
    """Apply :func:`clean_readings` and drop the duplicate rows left by repeated uploads."""
    return clean_readings(plots, keys, metrics).distinct()


def pack_metrics(
    readings: DataFrame, keys: Sequence[str], **statistics: str
) -> DataFrame:
    """Aggregate every reading column into one array, ``metrics``, per group.

    Each element holds ``metric``, ``readings`` (their count) and the ``statistics``, which are SQL
    aggregates with ``{}`` as a placeholder for the reading column, such as ``mean="avg({})"``.
    """

    def build_struct_expr(metric: str) -> str:
        aggregates = {"readings": "count({})", **statistics}
        fields = (
            f"{sql.format(_quote_reading_column(metric))} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({metric!r} AS metric, {', '.join(fields)})"

    struct_exprs = ", ".join(map(build_struct_expr, list_metrics(readings)))
    return readings.groupBy(*keys).agg(F.expr(f"array({struct_exprs}) AS metrics"))


def unpack_metrics(packed: DataFrame) -> DataFrame:
    """Explode ``metrics`` to one row per group and metric, dropping those with no readings."""
    return (
        packed.select("*", F.inline("metrics")).drop("metrics").filter("readings > 0")
    )


def aggregate_per_metric(
    plots: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] | None = None,
    **statistics: str,
) -> DataFrame:
    """Aggregate deduplicated plots to one row per group and metric; see :func:`pack_metrics`."""
    return unpack_metrics(
        pack_metrics(deduplicate_readings(plots, keys, metrics), keys, **statistics)
    )


def arm_means(
    plots: DataFrame, regimes: Regimes, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``readings`` and ``arm_mean`` per arm and metric.

    Rows are repartitioned by trial before the metrics are exploded, so that downstream per-trial
    operations do not have to shuffle the exploded rows.
    """
    readings = deduplicate_readings(filter_arm_rows(plots, regimes), ARM_KEYS, metrics)
    return unpack_metrics(
        pack_metrics(readings, ARM_KEYS, arm_mean="avg({})").repartition("trial_id")
    )


def trial_means(plots: DataFrame) -> DataFrame:
    """Compute ``readings`` and ``trial_mean`` per trial and metric, across all arms."""
    return aggregate_per_metric(plots, ["trial_id"], trial_mean="avg({})")


def compute_cohort_trial_means(
    plots: DataFrame, trials: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Compute :func:`trial_means` plus the ``total``, for registered trials that have a cohort."""
    readings = deduplicate_readings(plots, ["trial_id"], metrics)
    packed = pack_metrics(readings, ["trial_id"], total="sum({})")
    with_cohort = unpack_metrics(packed.join(get_trial_cohorts(trials), "trial_id"))
    return with_cohort.withColumn("trial_mean", F.expr("total / readings"))


def build_trial_profiles(plots: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per trial, with the mean of each metric in a column named after it."""
    readings = deduplicate_readings(plots, ["trial_id"], metrics)
    return readings.groupBy("trial_id").agg(
        *(F.avg(reading(m)).alias(m) for m in metrics)
    )


def get_trial_cohorts(trials: DataFrame) -> DataFrame:
    """Return the state and crop of every registered trial that has both."""
    return filter_not_null(trials, COHORT_KEYS).select("trial_id", *COHORT_KEYS)


def get_trial_crops(trials: DataFrame) -> DataFrame:
    """Return the crop of every registered trial that has one."""
    return filter_not_null(trials, ["crop"]).select("trial_id", "crop")


def _quote_reading_column(metric: str) -> str:
    return "`" + reading(metric).replace("`", "``") + "`"
