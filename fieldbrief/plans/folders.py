"""Jobs that read or write manually maintained folders. Their ``source`` is a single folder."""

from pyspark.sql import DataFrame, SparkSession

from fieldbrief.domain import FOLDER_KEYS
from fieldbrief.operators import benchmark_files, texts
from fieldbrief.operators.configs import page_configs
from fieldbrief.operators.summaries import read_all_kinds
from fieldbrief.session import new_scratch_path
from fieldbrief.sources.files import read_contents
from fieldbrief.sources.folders import (
    list_summary_folders,
    read_cohort_folders,
    read_config_folder,
    write_summary_folders,
)
from fieldbrief.sources.store import StoredTable, path_exists
from fieldbrief.sources.tables import read_table


def load_page_configs(spark: SparkSession, source: str) -> DataFrame:
    """Load and validate the page configurations before incurring any model costs."""
    return page_configs(read_config_folder(spark, source)).select(
        "page",
        "status",
        "thresholds_path",
        "template",
        "metadata_columns",
        "threshold_keys",
    )


def load_benchmarks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all cohort benchmark files into one typed table, listing invalid ones in ``rejects``."""
    output = output or new_scratch_path(spark, "benchmarks")
    parsed = benchmark_files.parse_files(read_cohort_folders(spark, source))
    StoredTable(spark, f"{output}/rejects").write(
        benchmark_files.find_rejected_files(parsed)
    )
    return benchmark_files.extract_regional_values(parsed)


def scan_summary_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trials: DataFrame | str = "",
) -> DataFrame:
    """Ingest all trials' saved ``summaries`` in page order and record the ``empty_folders``.

    On an object store, pass the ``trials`` to read as a DataFrame or table location. Their folders
    are then listed in parallel, so no single task has to list them all.
    """
    output = output or new_scratch_path(spark, "saved-summaries")
    if isinstance(trials, str):
        trials = read_table(spark, "trials", trials) if trials else None
    listing = list_summary_folders(spark, source, trials)
    StoredTable(spark, f"{output}/empty_folders").write(
        texts.find_folders_without_text(listing)
    )
    summaries = texts.with_texts(
        read_contents(texts.order_pages(listing), source)
    ).selectExpr(*FOLDER_KEYS, "file_name", "page", "slot_no", "text AS summary")
    return StoredTable(spark, f"{output}/summaries", partition_by=["kind"]).write(
        summaries
    )


def save_summary_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the summaries in a workflow's output as text files for manual review and editing.

    ``output`` must not exist, to avoid overwriting edits. Returns the folder and its file count.
    """
    output = output or new_scratch_path(spark, "summary-files")
    if path_exists(spark, output):
        raise FileExistsError(output)
    count = write_summary_folders(
        texts.summaries_to_files(read_all_kinds(spark, source)), output
    )
    return spark.createDataFrame([(output, count)], "folder string, files bigint")
