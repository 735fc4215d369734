"""Workflow reruns: change detection for computed metrics, and an audit log of each run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import FOLDER_KEYS, KINDS
from fieldbrief.functions.jsontext import json_approx_equal
from fieldbrief.operators.reports import REPORT_KEYS
from fieldbrief.operators.summaries import get_summary_store
from fieldbrief.sources.store import (
    KeyedTable,
    StoredTable,
    VersionedFolder,
    materialized,
)

REPORT_STAGE = "report"


def update_if_changed(
    table: StoredTable, computed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite the table with ``computed_df``, skipping the write if nothing has changed.

    Floating-point sums vary in their last digits between runs. A stored row is therefore kept
    unless it differs by more than that tolerance, so rounding noise never triggers another paid
    model call.
    """
    updated_df = diff_against_stored(table, computed_df, keys)
    return table.read() if updated_df is None else table.write(updated_df)


def diff_against_stored(
    table: StoredTable, computed_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the rows :func:`update_if_changed` would write, or None if nothing has changed."""
    if not table.exists():
        return computed_df
    old_df, new_df = (
        df.select(*keys, F.struct(*computed_df.columns).alias(name))
        for name, df in {"old": table.read(), "new": computed_df}.items()
    )
    is_same = json_approx_equal(F.to_json("old"), F.to_json("new"))
    compared_df = materialized(
        old_df.join(new_df, list(keys), "full").withColumn("is_same", is_same)
    )
    if compared_df.filter("NOT is_same").isEmpty():
        return None
    df = compared_df.filter("new IS NOT NULL").selectExpr(
        "if(is_same, old, new) AS row"
    )
    return df.select("row.*")


class RunLog:
    """Log of a workflow's completed runs and the table versions each one produced.

    An interrupted run keeps its run number when restarted. Every stored row is tagged with the
    number of the run that wrote it, so model calls made before the interruption are still counted.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._entries = VersionedFolder(spark, f"{output}/_runs")

    def finished_runs(self) -> int:
        """Return the number of completed runs."""
        if not self._entries.exists():
            return 0
        return self._entries.manifest(self._entries.latest_version())["run_no"]

    def finish(self, run_no: int, report_table: str) -> None:
        """Record that a run has finished updating the summaries and ``report_table``."""
        stores = self._stores(report_table)
        versions = {stage: store.latest_version() for stage, store in stores.items()}
        with self._entries.new_version(
            run_no=run_no, table=report_table, versions=versions
        ):
            return

    def model_calls(self) -> DataFrame:
        """Return ``rows_stored``, ``model_calls`` and ``unanswered`` per run and ``stage``."""
        stage_totals = (
            df.filter(F.col("run_no") == entry["run_no"]).agg(
                F.lit(entry["run_no"]).alias("run_no"),
                F.lit(stage).alias("stage"),
                F.count("*").alias("rows_stored"),
                F.zeroifnull(F.sum("attempts")).alias("model_calls"),
                F.expr("count_if(attempts > 0 AND status != 'ok') AS unanswered"),
            )
            for entry in self._all_entries()
            for stage, df in self._tables_after(entry).items()
        )
        return reduce(DataFrame.unionByName, stage_totals)

    def work(self, run_no: int = 0) -> DataFrame:
        """Return the reports as of a run (the latest by default), with that run's request counts.

        ``pages_asked`` counts the report's source pages that the run sent to the model, and
        ``pages_failed`` counts those that got no response. ``report_asked`` indicates whether the
        run sent the request for the report itself.
        """
        entries = {entry["run_no"]: entry for entry in self._all_entries()}
        run_no = run_no or max(entries)
        if run_no not in entries:
            raise ValueError(f"{self._output} has {len(entries)} finished runs.")
        tables = self._tables_after(entries[run_no])
        was_requested = (F.col("run_no") == run_no) & (F.col("attempts") > 0)
        requested_dfs = (
            tables[kind].filter(was_requested).withColumn("kind", F.lit(kind))
            for kind in KINDS
        )
        count_exprs = {
            "pages_asked": F.count("*"),
            "pages_failed": F.expr("count_if(status != 'ok')"),
        }
        folder_counts_df = (
            reduce(
                DataFrame.unionByName,
                (df.select(*FOLDER_KEYS, "status") for df in requested_dfs),
            )
            .groupBy(FOLDER_KEYS)
            .agg(*(count.alias(name) for name, count in count_exprs.items()))
        )
        output_cols = [
            *REPORT_KEYS,
            "pages_used",
            "pages_rejected",
            "status",
            "report",
            *count_exprs,
        ]
        reports_df = (
            tables[REPORT_STAGE]
            .join(folder_counts_df, FOLDER_KEYS, "left")
            .fillna(0, [*count_exprs])
        )
        return reports_df.select(*output_cols, was_requested.alias("report_asked"))

    def _all_entries(self) -> list[dict]:
        if not self._entries.exists():
            raise FileNotFoundError(f"No run has finished at {self._output}")
        return [
            self._entries.manifest(version)
            for version in self._entries.finished_versions()
        ]

    def _stores(self, report_table: str) -> dict[str, KeyedTable]:
        stores = {
            kind: get_summary_store(self._spark, self._output, kind) for kind in KINDS
        }
        stores[REPORT_STAGE] = KeyedTable(
            self._spark, f"{self._output}/{report_table}", REPORT_KEYS
        )
        return stores

    def _tables_after(self, entry: dict) -> dict[str, DataFrame]:
        stores = self._stores(entry["table"])
        return {
            stage: stores[stage].read(version)
            for stage, version in entry["versions"].items()
        }
