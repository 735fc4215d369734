"""Single entry point for model calls, run in independently committed micro-batches ("waves").

A wave has as many tasks as the model's concurrency limit allows, each with a bounded number of
rows. A failed task therefore repeats only its own few calls, and an interrupted job loses at most
one wave. Rows are repartitioned while they are still narrow, before prompts are built.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.models import Model
from fieldbrief.operators.inference import run_completions, get_max_concurrent_tasks
from fieldbrief.sources.store import KeyedTable, materialized, pin_settings

logger = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]

# Minimum rows per task for hash partitioning by key to distribute them evenly enough.
_MIN_ROWS_TO_REBALANCE = 1_000


@dataclass(frozen=True)
class RunReport:
    """Row and model call counts for one run against a store."""

    run_no: int
    rows_stored: int
    model_calls: int


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity step)."""
    return rows


def digest_with_revision(digest: Column, revision: str) -> Column:
    """Combine a request digest with the model revision. A null digest stays null."""
    return F.sha2(F.concat(digest, F.lit(revision)), 256) if revision else digest


def run_in_waves(
    pending_df: DataFrame,
    process_wave: Step,
    store: KeyedTable,
    model: Model,
    run_no: int | None = None,
    by_key: bool = False,
) -> RunReport:
    """Apply ``process_wave`` to ``pending_df`` and upsert the results, tagged with ``run_no``.

    ``process_wave`` calls the model and must keep the ``attempts`` column. It must not shuffle. By
    default, ``run_no`` comes from the store, which counts only the runs that modified it.

    With ``by_key``, a single large wave is hash-partitioned by the store's keys. This avoids a
    shuffle if the input is already partitioned by those keys into the same number of partitions.
    """
    spark = pending_df.sparkSession
    pin_settings(spark, store.path, dry_run=model.is_stand_in)
    run_no = run_no or (store.notes()["run_no"] + 1 if store.exists() else 1)
    num_tasks = get_max_concurrent_tasks(spark, model)
    num_pending = pending_df.count()
    rows_stored = model_calls = 0
    if num_pending or not store.exists():
        waves = _split_into_waves(
            pending_df,
            store.keys,
            math.ceil(num_pending / (num_tasks * model.rows_per_task)),
        )
        keys = (
            store.keys
            if by_key
            and len(waves) == 1
            and num_pending >= num_tasks * _MIN_ROWS_TO_REBALANCE
            else []
        )
        for wave_df in waves:
            results_df = process_wave(wave_df.repartition(num_tasks, *keys)).withColumn(
                "run_no", F.lit(run_no)
            )
            merged_df = store.merge(
                results_df, notes={"run_no": run_no, "revision": model.revision}
            )
            wave_rows, wave_calls = merged_df.agg(
                F.count("*"), F.sum("attempts")
            ).first()
            rows_stored = rows_stored + wave_rows
            model_calls = model_calls + (wave_calls or 0)
    report = RunReport(run_no, rows_stored, model_calls)
    logger.info("%s: %s", store.path, report)
    return report


def complete_into(
    store: KeyedTable,
    rows: DataFrame,
    request: Column,
    model: Model,
    *,
    expand: Step = unchanged,
    carried: Sequence[str] = (),
    answer_as: str = "answer",
    retry_failed: bool = True,
    run_no: int | None = None,
) -> DataFrame:
    """Return :func:`run_completions` results for ``expand(rows)``, using the store as a cache.

    The store holds its keys, the ``carried`` columns and a digest of each request. A rerun
    therefore resumes an interrupted run and only sends requests that are new, changed or, with
    ``retry_failed``, previously failed. A different model revision invalidates every response.
    """
    result_cols = ["status", answer_as, "backend", "error"]

    def build_requests(df: DataFrame) -> DataFrame:
        df = expand(df)
        status = F.col("status") if "status" in df.columns else F.lit("ok")
        requests_df = df.select(
            *store.keys, *carried, status.alias("status"), request.alias("request")
        )
        digest = F.sha2(F.array_join("request.messages.content", "\0"), 256)
        return requests_df.withColumn(
            "request_digest", digest_with_revision(digest, model.revision)
        )

    def send_requests(requests_df: DataFrame) -> DataFrame:
        responses_df = run_completions(requests_df, F.col("request"), model)
        responses_df = responses_df.withColumnRenamed("answer", answer_as)
        if "reused" in requests_df.columns:
            cached_cols = {
                name: F.nvl2("reused", f"reused.{name}", name) for name in result_cols
            }
            responses_df = responses_df.withColumns(cached_cols)
        return responses_df.select(
            *store.keys, *carried, *result_cols, "request_digest", "attempts"
        )

    if not store.exists():
        run_in_waves(
            rows,
            lambda wave_df: send_requests(build_requests(wave_df)),
            store,
            model,
            run_no,
        )
        return store.read()
    requests_df = build_requests(rows)
    pending_df = materialized(
        _find_outdated_rows(requests_df, store, carried, retry_failed)
    )
    run_in_waves(pending_df, send_requests, store, model, run_no)
    return store.read().join(requests_df, store.keys, "semi")


def _find_outdated_rows(
    requests_df: DataFrame,
    store: KeyedTable,
    carried: Sequence[str],
    retry_failed: bool,
) -> DataFrame:
    """Return the rows to upsert. Cache hits have a null request and the stored row in ``reused``."""
    stored_df = store.read()
    previous_df = stored_df.select(*store.keys, F.struct("*").alias("earlier"))
    is_final = (F.col("earlier.status") == "ok") | F.lit(not retry_failed)
    is_reusable = F.expr("request_digest = earlier.request_digest") & is_final
    is_still_skipped = F.expr("request IS NULL AND status = earlier.status")
    is_current = is_reusable | is_still_skipped
    for name in carried:
        is_current &= name in stored_df.columns and F.col(name).eqNullSafe(
            F.col(f"earlier.{name}")
        )
    return (
        requests_df.join(previous_df, store.keys, "left")
        .filter(~is_current.eqNullSafe(True))
        .withColumn("reused", F.when(is_reusable, F.col("earlier")))
        .withColumn("request", F.when(F.col("reused").isNull(), F.col("request")))
        .drop("earlier")
    )


def _split_into_waves(
    pending_df: DataFrame, keys: Sequence[str], num_waves: int
) -> list[DataFrame]:
    """Hash-partition rows into waves that can each be read without scanning the others."""
    if num_waves <= 1:
        return [pending_df]
    key_hash = F.xxhash64(*(key for key in keys if key in pending_df.columns))
    bucketed_df = pending_df.withColumn("wave", F.pmod(key_hash, num_waves))
    partitioned_df = materialized(
        bucketed_df.hint("rebalance", "wave"), partition_by=["wave"]
    )
    return [
        partitioned_df.filter(F.col("wave") == wave).drop("wave")
        for wave in range(num_waves)
    ]
