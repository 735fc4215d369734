"""Streaming tables. Results are independent of batching and arrival order, and include late rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import (
    COHORT_KEYS,
    COHORT_METRIC_KEYS,
    FOLDER_KEYS,
    REPORT_PAGES,
    TRIAL_PAGE_KEYS,
)
from fieldbrief.functions.dates import to_utc_date
from fieldbrief.functions.text import is_blank
from fieldbrief.models import Model
from fieldbrief.models.clients import HTTP_RATE_LIMITED
from fieldbrief.operators.inference import is_failed_call
from fieldbrief.operators.prompts import (
    parse_benchmark_files,
    make_comparison_prompt_builder,
)
from fieldbrief.operators.readings import (
    clean_readings,
    filter_cohort_rows,
    pack_metrics,
    unpack_metrics,
)
from fieldbrief.operators.summaries import refresh_summaries
from fieldbrief.operators.texts import is_text_file, extract_page_number
from fieldbrief.session import checkpoint_df
from fieldbrief.sources.store import KeyedTable
from fieldbrief.streaming.runner import (
    CATCH_UP,
    LiveTable,
    StreamOptions,
    start_upsert_stream,
    get_output_table,
)


def regional_benchmarks(
    plots: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> LiveTable:
    """Maintain the count, mean and latest load time per cohort and metric."""
    readings = clean_readings(
        filter_cohort_rows(plots), [*COHORT_KEYS, "loaded_at"]
    ).dropDuplicates(["plot_id"])
    cohort_stats = pack_metrics(
        readings,
        COHORT_KEYS,
        plot_mean="avg({})",
        last_loaded_at="max(nvl2({}, loaded_at, NULL))",
    )
    return start_upsert_stream(
        unpack_metrics(cohort_stats), output, COHORT_METRIC_KEYS, options
    )


def current_records(
    page_records: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> LiveTable:
    """Maintain the latest record (highest ``record_id``) and version count per trial and page."""
    latest_records = (
        page_records.dropDuplicates(["record_id"])
        .groupBy(TRIAL_PAGE_KEYS)
        .agg(
            F.max("record_id").alias("record_id"),
            *(
                F.max_by(name, "record_id").alias(name)
                for name in ("record_json", "loaded_at")
            ),
            F.count("*").alias("versions"),
        )
    )
    return start_upsert_stream(latest_records, output, TRIAL_PAGE_KEYS, options)


def page_comparisons(
    page_records: DataFrame,
    trials: DataFrame,
    comparative_files: DataFrame,
    templates: DataFrame,
    model: Model,
    output: str,
    options: StreamOptions = CATCH_UP,
    backlog: DataFrame | None = None,
) -> LiveTable:
    """Generate each page's regional comparison when its first record or a newer version arrives.

    The stored table is the only state: duplicates, older versions and batches replayed after a
    restart are detected against it and never sent to the model.

    After editing a benchmark or template, pass the previously processed records as ``backlog``.
    Comparisons whose prompt has changed are then regenerated before the stream resumes.
    """
    benchmarks = checkpoint_df(parse_benchmark_files(comparative_files))
    prompt_builder = make_comparison_prompt_builder(trials, benchmarks, templates)

    def upsert_comparisons(table: KeyedTable, batch_df: DataFrame) -> None:
        refresh_summaries(batch_df, table, prompt_builder, model)

    if backlog is not None:
        upsert_comparisons(
            get_output_table(backlog.sparkSession, output, TRIAL_PAGE_KEYS), backlog
        )
    return start_upsert_stream(
        page_records, output, TRIAL_PAGE_KEYS, options, merge=upsert_comparisons
    )


def report_readiness(
    summary_files: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> LiveTable:
    """Track each folder's missing report pages and the time at which it first became complete."""

    def first_saved_at(page: int) -> Column:
        return F.min(F.when(F.col("page") == page, F.col("modified_at")))

    missing_pages = F.filter(
        F.lit(list(REPORT_PAGES)), lambda _, i: F.get("saved_at", i).isNull()
    )
    readiness = (
        summary_files.withColumn(
            "page", F.when(is_text_file() & ~is_blank("content"), extract_page_number())
        )
        .groupBy(FOLDER_KEYS)
        .agg(F.array(*map(first_saved_at, REPORT_PAGES)).alias("saved_at"))
        .withColumn("missing", missing_pages)
        .select(
            *FOLDER_KEYS,
            (len(REPORT_PAGES) - F.size("missing")).alias("pages_present"),
            F.array_join(F.col("missing").cast("array<string>"), ",").alias(
                "missing_pages"
            ),
            F.when(F.size("missing") == 0, F.array_max("saved_at")).alias("ready_at"),
        )
    )
    return start_upsert_stream(readiness, output, FOLDER_KEYS, options)


def endpoint_health(
    model_calls: DataFrame, output: str, options: StreamOptions = CATCH_UP
) -> LiveTable:
    """Aggregate call counts, failures and latency per UTC day and route."""
    calls = model_calls.select(
        "call_id",
        to_utc_date("called_at").alias("call_date"),
        "route",
        "latency_ms",
        "http_status",
        is_failed_call().alias("has_failed"),
    )
    daily_stats = (
        calls.dropDuplicates(["call_id"])
        .groupBy("call_date", "route")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("has_failed").alias("failures"),
            F.count_if(F.col("http_status") == HTTP_RATE_LIMITED).alias("rate_limited"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
    return start_upsert_stream(daily_stats, output, ["call_date", "route"], options)
