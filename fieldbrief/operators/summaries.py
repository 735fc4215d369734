"""Generate page summaries and incrementally update the summary store."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import KINDS, REPORT_PAGES, TRIAL_PAGE_KEYS
from fieldbrief.functions.columns import select_non_null, record
from fieldbrief.models import Model
from fieldbrief.operators.inference import run_completions
from fieldbrief.operators.prompts import PromptBuilder, build_page_request
from fieldbrief.operators.records import get_current_records
from fieldbrief.operators.texts import extract_saved_texts
from fieldbrief.operators.waves import (
    RunReport,
    Step,
    run_in_waves,
    unchanged,
    digest_with_revision,
)
from fieldbrief.session import get_parallelism
from fieldbrief.sources.store import KeyedTable, materialized

# Stored columns needed to decide whether an existing summary is still valid.
_PREVIOUS_COLUMN_TYPES = {
    "record_id": "bigint",
    "record_digest": "string",
    "input_digests": "map<string, string>",
    "prompt_digest": "string",
    "status": "string",
    "summary": "string",
    "error": "string",
}
_MAX_LISTED_PAGES = 64


def get_rejected_pages(summaries_df: DataFrame, *carried: str) -> DataFrame:
    """Return the pages without a summary, with the ``reason`` and any model ``error``."""
    rejected_df = summaries_df.filter("status != 'ok'")
    return rejected_df.selectExpr(
        *TRIAL_PAGE_KEYS, *carried, "record_id", "status AS reason", "error"
    )


def get_summary_store(spark: SparkSession, output: str, kind: str) -> KeyedTable:
    """Return the partition of the ``summaries`` table under ``output`` for the given ``kind``."""
    return KeyedTable(
        spark, f"{output}/summaries/kind={kind}", TRIAL_PAGE_KEYS, bucket_bytes=None
    )


def read_all_kinds(spark: SparkSession, output: str) -> DataFrame:
    """Union every :func:`get_summary_store` partition, adding a ``kind`` column."""
    partition_dfs = (get_summary_store(spark, output, kind).read() for kind in KINDS)
    labelled_dfs = (
        df.withColumn("kind", F.lit(kind)) for kind, df in zip(KINDS, partition_dfs)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def drop_orphaned_pages(stored_df: DataFrame, page_records: DataFrame) -> DataFrame:
    """Filter out pages with no source record. They remain in the store in case it is restored.

    Keys are compared first, so the text columns are only shuffled if a record was deleted.
    """
    record_keys_df = page_records.select(
        *TRIAL_PAGE_KEYS, F.lit(True).alias("is_recorded")
    )
    joined_keys_df = stored_df.select(TRIAL_PAGE_KEYS).join(
        record_keys_df, TRIAL_PAGE_KEYS, "left"
    )
    orphan_count = joined_keys_df.filter("is_recorded IS NULL").count()
    return (
        stored_df.join(record_keys_df, TRIAL_PAGE_KEYS, "semi")
        if orphan_count
        else stored_df
    )


def refresh_summaries(
    page_records: DataFrame,
    store: KeyedTable,
    prompt_builder: PromptBuilder,
    model: Model,
    *,
    retry_failed: bool = False,
    keep_prompts: bool = False,
    annotate: Step = unchanged,
    is_whole: bool = False,
    run_no: int | None = None,
) -> RunReport:
    """Upsert summaries for a load of records into a store keyed by trial and page.

    Pending work is derived from the store alone, so the same call resumes an interrupted run,
    merges a new load, applies an edit, or is a no-op for inputs already processed. Each response is
    stored with the digests of its record, its prompt and the prompt's other inputs, which include
    the ``model`` revision.

    A page's ``outcome`` is ``inserted`` if it is new, ``updated`` if its record or prompt changed,
    and ``reused`` (no model call) if a newer record has identical content. ``changed_inputs`` lists
    what changed. An edit that does not affect a page's prompt leaves its row untouched.
    With ``retry_failed``, failed requests are retried. Pages missing from the load are not checked,
    so pass all records after an edit. With ``is_whole``, the load is a full snapshot and its
    current record for a page wins even if a newer one is stored. ``annotate`` may derive extra
    columns to store from a page's ``prompt`` and ``summary``; it must not shuffle.
    """
    prompt_builder = _with_revision(prompt_builder, model.revision)
    pending_df = _find_pending_pages(
        page_records, store, prompt_builder, retry_failed, is_whole
    )

    def summarize_wave(wave_df: DataFrame) -> DataFrame:
        summaries_df = annotate(
            _generate_summaries(prompt_builder.build(wave_df), model)
        )
        return summaries_df if keep_prompts else summaries_df.drop("prompt")

    return run_in_waves(pending_df, summarize_wave, store, model, run_no, by_key=True)


def get_pending_prompts(
    page_records: DataFrame,
    store: KeyedTable,
    prompt_builder: PromptBuilder,
    retry_failed: bool = False,
    revision: str = "",
) -> DataFrame:
    """Return the prompts :func:`refresh_summaries` would send for a full load, with the reasons.

    ``revision`` defaults to the model revision that last wrote to the store.
    """
    if not revision and store.exists():
        revision = store.notes().get("revision", "")
    prompt_builder = _with_revision(prompt_builder, revision)
    pending_df = _find_pending_pages(
        page_records, store, prompt_builder, retry_failed, is_whole=True
    )
    prompts_df = prompt_builder.build(pending_df).filter(
        "status = 'ok' AND outcome != 'reused'"
    )
    return prompts_df.select(*TRIAL_PAGE_KEYS, "outcome", _changed_inputs(), "prompt")


def _with_revision(prompt_builder: PromptBuilder, revision: str) -> PromptBuilder:
    """Wrap a prompt builder so that its digests include the model revision."""
    revision_map = F.create_map(F.lit("model"), F.lit(revision or None).cast("string"))
    input_cols = {"input_digests": F.map_concat("input_digests", revision_map)}
    digest_cols = {
        **input_cols,
        "prompt_digest": digest_with_revision(F.col("prompt_digest"), revision),
    }
    return PromptBuilder(
        gather=prompt_builder.gather,
        fingerprint=lambda pages: prompt_builder.fingerprint(pages).withColumns(
            input_cols
        ),
        build=lambda records: prompt_builder.build(records).withColumns(digest_cols),
    )


def _previous_row_struct(stored_columns: Sequence[str]) -> Column:
    """Build a struct of the ``_PREVIOUS_COLUMN_TYPES`` columns, with nulls for missing ones."""
    fields = {
        name: F.col(name) if name in stored_columns else F.lit(None).cast(data_type)
        for name, data_type in _PREVIOUS_COLUMN_TYPES.items()
    }
    return record(**fields)


def _find_pending_pages(
    page_records: DataFrame,
    store: KeyedTable,
    prompt_builder: PromptBuilder,
    retry_failed: bool,
    is_whole: bool,
) -> DataFrame:
    """Return the gathered records to upsert, with their ``outcome`` and ``earlier`` stored row.

    Candidate pages are identified from ids and digests. Record JSON is fetched and prompts are
    built only for those candidates, to confirm whether they have changed.
    """
    if not store.exists():
        payloads_df = page_records.select(*TRIAL_PAGE_KEYS, "record_id", "record_json")
        records_df = get_current_records(
            payloads_df.repartition(get_parallelism(store.spark), *TRIAL_PAGE_KEYS)
        )
        insert_cols = {
            "earlier": _previous_row_struct([]),
            "outcome": F.lit("inserted"),
        }
        return prompt_builder.gather(records_df).withColumns(insert_cols)

    is_current = F.expr("record_id <=> earlier.record_id")
    is_newer = (
        ~is_current if is_whole else F.expr("nvl(record_id > earlier.record_id, true)")
    )
    has_failed = F.expr("earlier.prompt_digest IS NOT NULL AND earlier.status != 'ok'")
    is_retry = F.lit(retry_failed) & has_failed

    stored_df = store.read() if is_whole else store.look_up(page_records)
    stored_df = stored_df.select(
        *TRIAL_PAGE_KEYS, _previous_row_struct(stored_df.columns).alias("earlier")
    )
    latest_ids_df = page_records.groupBy(TRIAL_PAGE_KEYS).agg(
        F.max("record_id").alias("record_id")
    )
    candidates_df = materialized(
        prompt_builder.fingerprint(prompt_builder.gather(latest_ids_df))
        .join(stored_df, TRIAL_PAGE_KEYS, "left")
        .filter(
            is_newer | (is_current & (is_retry | (F.size(_changed_digest_keys()) > 0)))
        )
        .drop("input_digests")
    )

    # An edit affects the same few pages of every trial. That is too many rows to broadcast, but
    # few enough distinct page numbers for an IN filter.
    page_numbers = [
        row.page
        for row in candidates_df.select("page").distinct().take(_MAX_LISTED_PAGES + 1)
    ]
    if len(page_numbers) <= _MAX_LISTED_PAGES:
        page_records = page_records.filter(F.col("page").isin(page_numbers))

    join_keys = [*TRIAL_PAGE_KEYS, "record_id"]
    payloads_df = (
        page_records.select(*join_keys, "record_json")
        .join(candidates_df, join_keys, "semi")
        .distinct()
    )
    records_df = candidates_df.join(payloads_df, join_keys)
    is_same_prompt = F.expr("prompt_digest = earlier.prompt_digest") & ~is_retry
    is_rejected_again = F.expr("prompt_digest IS NULL AND status = earlier.status")
    is_still_valid = (is_same_prompt | is_rejected_again).eqNullSafe(True)
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(is_still_valid & ~_has_record_changed(), "reused")
        .otherwise("updated")
    )
    pending_outcome = select_non_null(F.when(is_newer | ~is_still_valid, outcome))
    return materialized(
        prompt_builder.build(records_df).select(
            *records_df.columns, pending_outcome.alias("outcome")
        )
    )


def _has_record_changed() -> Column:
    return ~F.sha2("record_json", 256).eqNullSafe(F.col("earlier.record_digest"))


def _changed_digest_keys() -> Column:
    def has_changed(name: Column, digest: Column) -> Column:
        return ~digest.eqNullSafe(F.col("earlier.input_digests")[name])

    return F.map_keys(F.map_filter("input_digests", has_changed))


def _changed_inputs() -> Column:
    input_names = F.concat_ws(
        ", ", F.when(_has_record_changed(), "record"), _changed_digest_keys()
    )
    return F.when(F.col("outcome") == "updated", input_names).alias("changed_inputs")


def _generate_summaries(prompts_df: DataFrame, model: Model) -> DataFrame:
    is_reused = F.col("outcome") == "reused"
    responses_df = run_completions(
        prompts_df, F.when(~is_reused, build_page_request()), model
    )
    result_cols = (
        F.when(is_reused, F.col(f"earlier.{name}")).otherwise(F.col(name)).alias(name)
        for name in ("status", "summary", "error")
    )
    return responses_df.withColumnRenamed("answer", "summary").select(
        *TRIAL_PAGE_KEYS,
        "record_id",
        F.sha2("record_json", 256).alias("record_digest"),
        "input_digests",
        "prompt_digest",
        "prompt",
        *result_cols,
        "attempts",
        "outcome",
        _changed_inputs(),
    )


def find_stale_summaries(
    page_records: DataFrame, summary_files: DataFrame
) -> DataFrame:
    """Return the summaries that are missing or were saved before their current record was loaded."""

    def last_saved_at(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("modified_at"))).alias(
            f"{kind}_saved_at"
        )

    records_df = get_current_records(
        page_records.filter(F.col("page").isin(*REPORT_PAGES))
    )
    saved_df = (
        extract_saved_texts(summary_files)
        .groupBy(TRIAL_PAGE_KEYS)
        .agg(*map(last_saved_at, KINDS))
    )
    kind_structs = (
        record(kind=F.lit(kind), saved_at=f"{kind}_saved_at") for kind in KINDS
    )
    return (
        records_df.join(saved_df, TRIAL_PAGE_KEYS, "left")
        .select("*", F.inline(F.array(*kind_structs)))
        .filter("saved_at IS NULL OR saved_at < loaded_at")
        .select(*TRIAL_PAGE_KEYS, "kind", "record_id", "loaded_at", "saved_at")
        .withColumn("reason", F.expr("if(saved_at IS NULL, 'missing', 'stale')"))
    )
