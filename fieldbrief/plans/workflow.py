"""End-to-end workflow in one job: benchmarks, page summaries, comparisons and final reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbrief.domain import (
    COHORT_KEYS,
    COMPARISON_KIND,
    KINDS,
    PAGE_KIND,
    TRIAL_PAGE_KEYS,
)
from fieldbrief.functions.text import figures
from fieldbrief.models import Model
from fieldbrief.models.stand_ins import PAGE_MODEL, QUOTING_MODEL, REPORT_MODEL
from fieldbrief.operators import benchmark_files, prompts, reports, summaries
from fieldbrief.operators.benchmarks import nitrogen_benchmarks
from fieldbrief.operators.configs import page_configs
from fieldbrief.operators.grounding import find_unsupported_figures
from fieldbrief.operators.reports import REPORT_KEYS
from fieldbrief.operators.reruns import RunLog, diff_against_stored, update_if_changed
from fieldbrief.operators.waves import Step, complete_into, unchanged
from fieldbrief.plans.findings import page_findings
from fieldbrief.plans.standings import trial_fact_sheet
from fieldbrief.session import new_scratch_path, run_concurrently
from fieldbrief.sources.folders import publish_cohort_folders
from fieldbrief.sources.store import (
    KeyedTable,
    StoredTable,
    VersionedFolder,
    materialized,
    path_exists,
    pin_settings,
)
from fieldbrief.sources.tables import Source, TrialData

_PAGE_COUNT_COLUMNS = ["pages_used", "pages_rejected"]
_RESULT_COLUMNS = [*REPORT_KEYS, *_PAGE_COUNT_COLUMNS, "status", "report"]


def run_trial_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    page_model: Model = PAGE_MODEL,
    report_model: Model = REPORT_MODEL,
    retry_failed: bool = False,
) -> DataFrame:
    """Generate a final report in every style for every trial from the plots and page records.

    Each stage is persisted under ``output`` and read back by the next: ``benchmarks`` and
    ``benchmark_files``, ``summaries`` partitioned by kind, ``rejects``, and ``reports``. An invalid
    page or a failed model call affects only its own row.

    Rerunning with the same ``output`` reloads every input and produces the same result as a fresh
    run. Completed work is skipped: the model is called only for pages with a new or changed record
    or prompt, and for the affected reports. With ``retry_failed``, failed calls are also retried.
    Use :func:`preview_rerun` to estimate the cost of a run, and :func:`model_calls_by_run` and
    :func:`work_of_run` to audit it afterwards.
    """
    data = TrialData(spark, source)
    run = _WorkflowRun("plain", data, output, page_model, report_model, retry_failed)
    summaries_df = run.summarize_pages(run.publish_benchmarks())
    return run.write_reports("reports", reports.concat_summaries(summaries_df)).select(
        _RESULT_COLUMNS
    )


def run_grounded_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    page_model: Model = PAGE_MODEL,
    report_model: Model = QUOTING_MODEL,
) -> DataFrame:
    """Run the workflow grounded in computed figures and quarantine reports that quote any others.

    Extends :func:`run_trial_reports` by passing each comparison its page's ``findings``, and each
    final report its trial's row of ``fact_sheets`` and ``standings``. Figures in a comparison that
    are missing from its prompt are written to ``unsupported_figures``. All final responses are
    stored in ``answers``; valid ones go to ``reports``, and those with figures missing from their
    context go to ``held``. A rerun repeats only the calls that failed or whose figures changed.
    """
    data = TrialData(spark, source)
    run = _WorkflowRun(
        "grounded", data, output, page_model, report_model, retry_failed=True
    )
    nitrogen = run.publish_benchmarks()
    computed_findings = page_findings(spark, source, plot_benchmark=True)
    findings = update_if_changed(
        run.table("findings"), computed_findings, TRIAL_PAGE_KEYS
    )
    fact_sheets = run.table("fact_sheets").write(trial_fact_sheet(spark, source))
    standings = run.table("standings").write(reports.standings(data.plots, data.trials))

    summaries_df = run.summarize_pages(nitrogen, findings)
    comparisons = summaries_df.filter(F.col("kind") == COMPARISON_KIND)
    unsupported_figure = F.explode("unsupported_figures").alias("figure")
    run.table("unsupported_figures").write(
        comparisons.select(*TRIAL_PAGE_KEYS, unsupported_figure)
    )

    def with_given_figures(contexts: DataFrame) -> DataFrame:
        return contexts.withColumn(
            "given_figures", F.array_distinct(figures("context"))
        )

    report_inputs = reports.append_facts(
        reports.concat_summaries(summaries_df), fact_sheets
    )
    report_inputs = reports.append_standing(report_inputs, standings)
    validated_df = (
        run.write_reports(
            "answers", report_inputs, with_given_figures, ["given_figures"]
        )
        .withColumn(
            "unsupported_figures",
            find_unsupported_figures("report", F.col("given_figures")),
        )
        .withColumn("unsupported", F.array_size("unsupported_figures").cast("long"))
        .withColumn("status", F.expr("if(unsupported > 0, 'held', status)"))
    )
    run.table("reports").write(
        validated_df.filter("status = 'ok'").select(_RESULT_COLUMNS)
    )
    held_df = validated_df.filter("status = 'held'").select(
        *_RESULT_COLUMNS, "unsupported_figures"
    )
    run.table("held").write(held_df)
    return validated_df.select(*_RESULT_COLUMNS, "unsupported")


def preview_rerun(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    retry_failed: bool = False,
    revision: str = "",
) -> DataFrame:
    """List the pages that a rerun into ``output`` would send to the model, with the reason for each.

    Pass a ``revision`` to estimate the cost of changing the page model. No model is called, and
    ``output`` is not modified.
    """
    data, output = TrialData(spark, source), output or new_scratch_path(
        spark, "trial-reports"
    )

    def preview_table(
        name: str, computed_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        table = StoredTable(spark, f"{output}/{name}")
        updated_df = diff_against_stored(table, computed_df, keys)
        return table.read() if updated_df is None else materialized(updated_df)

    nitrogen, findings = (
        preview_table("benchmarks", nitrogen_benchmarks(data.plots), COHORT_KEYS),
        None,
    )
    if path_exists(spark, f"{output}/findings"):
        computed_findings = page_findings(spark, source, plot_benchmark=True)
        findings = preview_table("findings", computed_findings, TRIAL_PAGE_KEYS)

    def get_pending_pages(
        kind: str, prompt_builder: prompts.PromptBuilder
    ) -> DataFrame:
        store = summaries.get_summary_store(spark, output, kind)
        pages = summaries.get_pending_prompts(
            data.page_records, store, prompt_builder, retry_failed, revision
        )
        return pages.withColumns(
            {"kind": F.lit(kind), "prompt_chars": F.length("prompt")}
        )

    pending_dfs = (
        get_pending_pages(*item)
        for item in _make_prompt_builders(data, nitrogen, findings).items()
    )
    return reduce(DataFrame.unionByName, pending_dfs).drop("prompt")


def model_calls_by_run(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows stored and the model calls made by each run in a workflow's output."""
    return RunLog(spark, source).model_calls()


def work_of_run(spark: SparkSession, source: str, run_no: int = 0) -> DataFrame:
    """Show what a run sent to the model for each report in a workflow's output; 0 is the latest run."""
    return RunLog(spark, source).work(run_no)


def _make_prompt_builders(
    data: TrialData, nitrogen: DataFrame, findings: DataFrame | None
) -> dict[str, prompts.PromptBuilder]:
    files = benchmark_files.with_computed_nitrogen(data.comparative_files, nitrogen)
    return {
        PAGE_KIND: prompts.make_summary_prompt_builder(page_configs(data.config_files)),
        COMPARISON_KIND: prompts.make_comparison_prompt_builder(
            data.trials,
            prompts.parse_benchmark_files(files),
            data.comparison_templates,
            findings,
        ),
    }


def _with_unsupported_figures(answered: DataFrame) -> DataFrame:
    return answered.withColumn(
        "unsupported_figures", find_unsupported_figures("summary", figures("prompt"))
    )


class _WorkflowRun:
    """The stages shared by the plain and grounded workflows, and their output directory."""

    def __init__(
        self,
        workflow: str,
        data: TrialData,
        output: str | None,
        page_model: Model,
        report_model: Model,
        retry_failed: bool,
    ):
        self.output = output or new_scratch_path(data.spark, "trial-reports")
        self._data, self._spark = data, data.spark
        self._page_model = page_model
        self._report_model = report_model
        self._retry_failed = retry_failed
        dry_run_flags = {
            "dry_pages": page_model.is_stand_in,
            "dry_reports": report_model.is_stand_in,
        }
        self._is_rerun = path_exists(data.spark, f"{self.output}/summaries")
        pin_settings(data.spark, self.output, workflow=workflow, **dry_run_flags)
        self._log = RunLog(data.spark, self.output)
        self._run_no = self._log.finished_runs() + 1

    def table(self, name: str) -> StoredTable:
        """Return the named table in the run's output directory."""
        return StoredTable(self._spark, f"{self.output}/{name}")

    def publish_benchmarks(self) -> DataFrame:
        """Return the nitrogen benchmarks, rewriting their table and files only if they changed."""
        table = self.table("benchmarks")
        nitrogen = update_if_changed(
            table, nitrogen_benchmarks(self._data.plots), COHORT_KEYS
        )
        files_dir = VersionedFolder(self._spark, f"{self.output}/benchmark_files")
        lineage = {"table_version": table.latest_version()}
        if (
            not files_dir.exists()
            or files_dir.manifest(files_dir.latest_version()) != lineage
        ):
            publish_cohort_folders(
                benchmark_files.build_nitrogen_files(nitrogen),
                files_dir.path,
                **lineage,
            )
        return nitrogen

    def summarize_pages(
        self, nitrogen: DataFrame, findings: DataFrame | None = None
    ) -> DataFrame:
        """Refresh the summaries and the rejected pages, and return :meth:`stored_summaries`."""
        data, model = self._data, self._page_model
        prompt_builders = _make_prompt_builders(data, nitrogen, findings)
        options = {
            "retry_failed": self._retry_failed,
            "is_whole": True,
            "run_no": self._run_no,
        }

        def refresh_kind(kind: str) -> None:
            store = summaries.get_summary_store(self._spark, self.output, kind)
            check_grounding = findings is not None and kind == COMPARISON_KIND
            annotate = _with_unsupported_figures if check_grounding else unchanged
            # Migrate outputs in the legacy schema, which stores prompts instead of unsupported figures.
            if (
                check_grounding
                and store.exists()
                and "prompt" in (stored_df := store.read()).columns
            ):
                store.merge(annotate(stored_df).drop("prompt"), store.notes())
            summaries.refresh_summaries(
                data.page_records,
                store,
                prompt_builders[kind],
                model,
                annotate=annotate,
                **options,
            )

        # Run sequentially if the model has a concurrency limit, since one kind alone saturates it.
        max_workers = 1 if model.max_concurrent_calls else None
        run_concurrently(self._spark, refresh_kind, KINDS, max_workers)
        summaries_df = self.stored_summaries()
        rejected_df = summaries.get_rejected_pages(summaries_df, "kind")
        update_if_changed(
            self.table("rejects"), rejected_df, [*TRIAL_PAGE_KEYS, "kind"]
        )
        return summaries_df

    def stored_summaries(self) -> DataFrame:
        """Return the summaries of both kinds, excluding pages whose records have been deleted."""
        stored_df = summaries.read_all_kinds(self._spark, self.output)
        records = self._data.page_records
        return (
            summaries.drop_orphaned_pages(stored_df, records)
            if self._is_rerun
            else stored_df
        )

    def write_reports(
        self,
        table: str,
        report_inputs: DataFrame,
        annotate: Step = unchanged,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert the final reports with the ``notes`` columns from ``annotate``, and finish the run."""

        def build_contexts(inputs_df: DataFrame) -> DataFrame:
            contexts = reports.with_contexts_for_all_styles(
                inputs_df, self._data.report_styles
            )
            contexts = contexts.withColumn(
                "kind", F.when(F.col("has_pages"), F.col("kind"))
            )
            return annotate(contexts.withColumnRenamed("pages", "pages_used"))

        reports_df = complete_into(
            KeyedTable(
                self._spark, f"{self.output}/{table}", REPORT_KEYS, bucket_bytes=None
            ),
            report_inputs,
            reports.build_final_request(),
            self._report_model,
            expand=build_contexts,
            carried=["kind", *_PAGE_COUNT_COLUMNS, *notes],
            answer_as="report",
            retry_failed=self._retry_failed,
            run_no=self._run_no,
        )
        self._log.finish(self._run_no, table)
        return reports_df
