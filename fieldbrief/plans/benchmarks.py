"""Jobs that compute, publish and audit regional benchmarks."""

from pyspark.sql import DataFrame, SparkSession

from fieldbrief.domain import COHORT_KEYS
from fieldbrief.operators import benchmark_files, benchmarks
from fieldbrief.operators.history import BenchmarkHistory
from fieldbrief.operators.records import extract_page_facts
from fieldbrief.session import new_scratch_path
from fieldbrief.sources.folders import publish_cohort_folders, read_cohort_folders
from fieldbrief.sources.store import StoredTable
from fieldbrief.sources.tables import Source, TrialData


def export_cohort_benchmark(
    spark: SparkSession, source: Source, state: str = "MN", crop: str = "Corn"
) -> DataFrame:
    """Compute average nitrogen rates for one state and crop, serialized as a JSON benchmark."""
    plots = benchmarks.filter_cohort(TrialData(spark, source).plots, state, crop)
    averages = benchmarks.compute_nitrogen_averages(plots)
    return averages.withColumn("benchmark_json", benchmarks.nitrogen_means_to_json())


def publish_regional_benchmarks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a nitrogen benchmark file per cohort and return the means read back from them."""
    output = output or new_scratch_path(spark, "nitrogen-benchmarks")
    computed = benchmarks.nitrogen_benchmarks(TrialData(spark, source).plots)
    stored = StoredTable(spark, f"{output}/table").write(computed)
    publish_cohort_folders(
        benchmark_files.build_nitrogen_files(stored), f"{output}/files"
    )
    published = benchmark_files.parse_nitrogen_files(
        read_cohort_folders(spark, f"{output}/files")
    )
    return stored.select(*COHORT_KEYS, "plot_rows").join(
        published, COHORT_KEYS, "right"
    )


def publish_page_benchmarks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute each page's regional averages from the page records and publish them as files."""
    output = output or new_scratch_path(spark, "page-benchmarks")
    data = TrialData(spark, source)
    facts = extract_page_facts(data.page_records, data.regimes)
    computed = benchmark_files.page_benchmarks(facts, data.trials)
    stored = StoredTable(spark, f"{output}/table").write(computed)
    publish_cohort_folders(benchmark_files.build_page_files(stored), f"{output}/files")
    return stored


def regional_benchmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute plot-level and trial-level averages of each metric by state and crop."""
    return benchmarks.compute_regional_benchmarks(TrialData(spark, source).plots)


def regional_arm_benchmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Average each plot metric by region, product and nitrogen regime."""
    data = TrialData(spark, source)
    return benchmarks.compute_regional_arm_benchmarks(data.plots, data.regimes)


def map_column_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Average the per-treatment nitrogen differences in the plot table's map column by region."""
    return benchmarks.compute_treatment_reduction_averages(
        TrialData(spark, source).plots
    )


def approx_cohort_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of each metric by region, as an outlier-robust range."""
    return benchmarks.compute_cohort_quantiles(TrialData(spark, source).plots)


def approx_network_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of plots, trials and growers that contribute to the benchmarks."""
    return benchmarks.estimate_network_coverage(TrialData(spark, source).plots)


def merge_monthly_benchmarks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each new month of plot uploads into the benchmark history and return all versions.

    Monthly versions are immutable once written, so run this only after the month has ended.
    """
    history = BenchmarkHistory(
        spark, output or new_scratch_path(spark, "benchmark-history")
    )
    history.merge(TrialData(spark, source).plots)
    return history.all_versions()


def benchmark_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """List the cohorts and pages that have records but no valid benchmark file."""
    data = TrialData(spark, source)
    return benchmark_files.find_coverage_gaps(
        data.page_records, data.trials, data.comparative_files
    )


def benchmark_drift(
    spark: SparkSession, source: Source, tolerance_pct: float = 5.0
) -> DataFrame:
    """Find manually maintained nitrogen benchmarks that are missing or drift from the plot data."""
    data = TrialData(spark, source)
    computed = benchmarks.nitrogen_benchmarks(data.plots)
    return benchmark_files.compute_nitrogen_drift(
        computed, data.comparative_files, tolerance_pct
    )
