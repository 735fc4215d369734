"""Regional benchmarks built from incremental monthly loads and versioned by month."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import COHORT_KEYS, COHORT_METRIC_KEYS
from fieldbrief.functions.dates import to_utc_date
from fieldbrief.operators.readings import (
    deduplicate_readings,
    filter_not_null,
    pack_metrics,
    rename_key_columns,
    unpack_metrics,
)
from fieldbrief.session import checkpoint_df
from fieldbrief.sources.store import StoredTable

_VERSION_SCHEMA = """
    load_month date, state string, crop string, metric string, new_readings bigint,
    readings bigint, total double"""


class BenchmarkHistory:
    """Running counts and totals per cohort and metric, with one stored version per monthly load.

    Each version adds one load to the previous version, so earlier plots are never reread, and a
    report can always be reproduced from the version it was generated with.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def months(self) -> list[datetime.date]:
        """Return the first day of each merged month, in chronological order."""
        return [datetime.date.fromisoformat(month) for month in self._loads()]

    def merge(self, plots: DataFrame) -> list[datetime.date]:
        """Merge each new UTC month of uploads and return the newly merged months.

        Each month is merged once, in full. Reloading a month is a no-op, but reloading it with a
        different plot count raises ``ValueError``, since the change would otherwise be lost.
        """
        keys = ["load_month", *COHORT_KEYS]
        plots_with_month = rename_key_columns(plots).withColumn(
            "load_month", F.trunc(to_utc_date("loaded_at"), "month")
        )
        readings = checkpoint_df(deduplicate_readings(plots_with_month, keys))
        plot_counts = dict(readings.groupBy("load_month").count().collect())
        merged_months = self.months()
        for month in set(merged_months) & set(plot_counts):
            previous_count = self._loads()[month.isoformat()]["plots"]
            if plot_counts[month] != previous_count:
                raise ValueError(
                    f"{month:%Y-%m} had {previous_count} plots before, not {plot_counts[month]}."
                )
        new_months = sorted(set(plot_counts) - set(merged_months))
        if merged_months and new_months and new_months[0] < merged_months[-1]:
            raise ValueError(
                f"Cannot merge {new_months[0]:%Y-%m} after {merged_months[-1]:%Y-%m}."
            )
        new_readings = filter_not_null(readings, COHORT_KEYS).filter(
            F.col("load_month").isin(new_months)
        )
        loads = checkpoint_df(pack_metrics(new_readings, keys, total="sum({})"))
        for month in new_months:
            load = unpack_metrics(loads.filter(F.col("load_month") == month))
            self._merge_month(month, load, plot_counts[month])
        return new_months

    def as_of(self, month: datetime.date) -> DataFrame:
        """Return the benchmark snapshot written when ``month`` was merged."""
        return _with_means(
            self._table.read(self._loads()[month.isoformat()]["version"])
        )

    def all_versions(self) -> DataFrame:
        """Return the union of all monthly benchmark snapshots."""
        empty_df = _with_means(
            self._table.spark.createDataFrame([], _VERSION_SCHEMA).limit(0)
        )
        return reduce(DataFrame.unionByName, map(self.as_of, self.months()), empty_df)

    def _merge_month(
        self, month: datetime.date, load: DataFrame, plot_count: int
    ) -> None:
        df = load.selectExpr(
            *COHORT_METRIC_KEYS, "readings AS new_readings", "readings", "total"
        )
        if self._table.exists():
            previous = self._table.read().withColumn("new_readings", F.lit(0))
            df = df.unionByName(previous.select(df.columns))
        sums = (
            F.sum(name).alias(name) for name in ("new_readings", "readings", "total")
        )
        snapshot = df.groupBy(
            F.lit(month).alias("load_month"), *COHORT_METRIC_KEYS
        ).agg(*sums)
        metadata = {
            "month": month.isoformat(),
            "plots": plot_count,
            "earlier": self._loads(),
        }
        self._table.write(snapshot, metadata)

    def _loads(self) -> dict[str, dict[str, int]]:
        """Map each merged month to its table ``version`` and its ``plots`` count."""
        if not self._table.exists():
            return {}
        metadata = self._table.notes()
        latest = {"version": self._table.latest_version(), "plots": metadata["plots"]}
        return {**metadata["earlier"], metadata["month"]: latest}


def _with_means(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("plot_mean", F.expr("total / readings")).drop("total")
