"""Jobs that use a model to generate summaries and regional comparisons of report pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import COMPARISON_KIND, PAGE_KIND, TRIAL_PAGE_KEYS
from fieldbrief.models import Model
from fieldbrief.models.stand_ins import PAGE_MODEL
from fieldbrief.operators import prompts, summaries
from fieldbrief.operators.configs import page_configs
from fieldbrief.operators.records import get_current_records
from fieldbrief.plans.findings import page_findings
from fieldbrief.session import checkpoint_df, new_scratch_path
from fieldbrief.sources.store import KeyedTable, StoredTable
from fieldbrief.sources.tables import Source, TrialData

_RECORD_KEYS = [*TRIAL_PAGE_KEYS, "record_id"]


def build_page_prompts(spark: SparkSession, source: Source) -> DataFrame:
    """Build each page's summary prompt, or a status explaining why it has none."""
    data = TrialData(spark, source)
    records = get_current_records(data.page_records)
    prompts_df = prompts.page_prompts(records, page_configs(data.config_files))
    return prompts_df.select(*_RECORD_KEYS, "status", "prompt")


def build_comparison_prompts(spark: SparkSession, source: Source) -> DataFrame:
    """Build each page's comparison prompt, or a status explaining why it has none."""
    data = TrialData(spark, source)
    prompts_df = _make_comparison_prompt_builder(data)(
        get_current_records(data.page_records)
    )
    return prompts_df.select(*_RECORD_KEYS, "status", "prompt")


def project_page_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Project each record to the fields used in comparison prompts and list the excluded keys."""
    data = TrialData(spark, source)
    projected = prompts.attach_template(
        get_current_records(data.page_records), data.comparison_templates
    )
    withheld = F.concat_ws(
        "|", F.sort_array(F.array_intersect("record_keys", "dropped_keys"))
    )
    return projected.select(
        *_RECORD_KEYS, "trial_json", withheld.alias("withheld_keys")
    )


def build_chat_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each page's summary and comparison requests as JSON for a batch endpoint."""
    request = F.to_json(prompts.build_page_request()).alias("request_json")
    return _build_all_prompts(spark, source).select(
        *_RECORD_KEYS, "kind", "status", request
    )


def route_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count pages by prompt status, as a dry run of what would be sent or rejected and why."""
    by_status = _build_all_prompts(spark, source).groupBy("kind", "page", "status")
    return by_status.agg(
        F.count("*").alias("trials"), F.min("trial_id").alias("first_trial_id")
    )


def summarize_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: Model = PAGE_MODEL,
) -> DataFrame:
    """Summarize every page of every trial, writing the ``summaries`` and ``rejects`` tables."""
    data = TrialData(spark, source)
    prompt_builder = prompts.make_summary_prompt_builder(
        page_configs(data.config_files)
    )
    return _generate_and_store_summaries(data, prompt_builder, model, output)


def compare_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: Model = PAGE_MODEL,
) -> DataFrame:
    """Compare every page with its region, writing the ``summaries`` and ``rejects`` tables."""
    data = TrialData(spark, source)
    return _generate_and_store_summaries(
        data, _make_comparison_prompt_builder(data), model, output
    )


def compare_pages_with_findings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: Model = PAGE_MODEL,
) -> DataFrame:
    """Compare pages using precomputed findings, so the model only has to write the prose."""
    data = TrialData(spark, source)
    prompt_builder = _make_comparison_prompt_builder(
        data, checkpoint_df(page_findings(spark, source))
    )
    return _generate_and_store_summaries(data, prompt_builder, model, output)


def refresh_page_summaries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: Model = PAGE_MODEL,
    retry_failed: bool = False,
) -> DataFrame:
    """Resume or update the stored summaries, calling the model only for new and changed pages."""
    data = TrialData(spark, source)
    store = KeyedTable(
        spark, output or new_scratch_path(spark, "page-summaries"), TRIAL_PAGE_KEYS
    )
    prompt_builder = prompts.make_summary_prompt_builder(
        page_configs(data.config_files)
    )
    records = data.page_records
    summaries.refresh_summaries(
        records, store, prompt_builder, model, retry_failed=retry_failed
    )
    return store.read()


def stale_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """List the summaries that are missing or older than their source record."""
    data = TrialData(spark, source)
    return summaries.find_stale_summaries(data.page_records, data.summary_files)


def _build_all_prompts(spark: SparkSession, source: Source) -> DataFrame:
    summary_df = build_page_prompts(spark, source).withColumn("kind", F.lit(PAGE_KIND))
    comparison_df = build_comparison_prompts(spark, source).withColumn(
        "kind", F.lit(COMPARISON_KIND)
    )
    return summary_df.unionByName(comparison_df)


def _make_comparison_prompt_builder(
    data: TrialData, findings: DataFrame | None = None
) -> prompts.PromptBuilder:
    benchmarks = prompts.parse_benchmark_files(data.comparative_files)
    return prompts.make_comparison_prompt_builder(
        data.trials, benchmarks, data.comparison_templates, findings
    )


def _generate_and_store_summaries(
    data: TrialData,
    prompt_builder: prompts.PromptBuilder,
    model: Model,
    output: str | None,
) -> DataFrame:
    """Generate summaries and write them to ``output``, along with the rejected pages.

    A rerun with the same ``output`` sends only new, changed and unanswered prompts.
    """
    output = output or new_scratch_path(data.spark, "summaries")
    store = KeyedTable(data.spark, f"{output}/summaries", TRIAL_PAGE_KEYS)
    records = data.page_records
    is_rerun = store.exists()
    summaries.refresh_summaries(
        records,
        store,
        prompt_builder,
        model,
        retry_failed=True,
        keep_prompts=True,
        is_whole=True,
    )
    stored = (
        summaries.drop_orphaned_pages(store.read(), records)
        if is_rerun
        else store.read()
    )
    StoredTable(data.spark, f"{output}/rejects").write(
        summaries.get_rejected_pages(stored)
    )
    return stored.select(*_RECORD_KEYS, "status", "prompt", "summary")
