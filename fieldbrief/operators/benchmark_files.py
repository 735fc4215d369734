"""Benchmark files: one JSON object of regional averages per cohort and report page.

``files_df`` has the columns ``state``, ``crop``, ``file_name`` and ``content``, whether the files
are maintained manually or generated here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import (
    COHORT_KEYS,
    COHORT_METRIC_KEYS,
    COHORT_PAGE_KEYS,
    FULL_REGIME,
    SETUP_PAGE,
    TRIAL_PAGE_KEYS,
)
from fieldbrief.functions.agronomy import is_control
from fieldbrief.functions.jsontext import deduplicate_keys, parse_json_map
from fieldbrief.functions.numeric import (
    snap_to_zero,
    difference_with_tolerance,
    finite_or_null,
    parse_number,
)
from fieldbrief.operators.benchmarks import NITROGEN_MEANS, nitrogen_means_to_json
from fieldbrief.operators.readings import get_trial_cohorts
from fieldbrief.operators.skew import broadcast_if_small

FILE_NAME_TEMPLATE = "page%s_comparative_metrics.json"

# Prepended to a record key to name its regional average.
REGIONAL_PREFIX = "Regional_Avg_"


def parse_page_from_file_name(file_name_col: str = "file_name") -> Column:
    """Extract the page number from a benchmark file name, or null if the name does not match."""
    pattern = r"^page([1-9][0-9]{0,8})_comparative_metrics\.json\z"
    return F.regexp_extract(file_name_col, pattern, 1).try_cast("int")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse files with valid names, adding ``page``, ``members`` and any rejection ``reason``."""
    reason = "CASE WHEN members IS NULL THEN 'bad_json' WHEN size(members) = 0 THEN 'empty' END"
    return (
        files_df.withColumn("page", parse_page_from_file_name())
        .filter("page IS NOT NULL")
        .withColumn("members", deduplicate_keys(parse_json_map("content")))
        .withColumn("reason", F.expr(reason))
    )


def extract_regional_values(parsed_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per JSON key; ``regional_value`` is null if non-numeric."""
    return parsed_df.select(
        *COHORT_PAGE_KEYS, F.explode("members").alias("metric", "raw")
    ).select(*COHORT_PAGE_KEYS, "metric", parse_number("raw").alias("regional_value"))


def find_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that are empty or malformed."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *COHORT_PAGE_KEYS, "file_name", "reason"
    )


def find_coverage_gaps(
    page_records_df: DataFrame, trials: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return cohort pages with no usable benchmark, with the reason and affected trial count."""
    trial_counts_df = (
        page_records_df.select(TRIAL_PAGE_KEYS)
        .distinct()
        .join(get_trial_cohorts(trials), "trial_id", "left")
        .groupBy(COHORT_PAGE_KEYS)
        .agg(F.count("*").alias("trials"), F.min("trial_id").alias("first_trial_id"))
    )
    reason = F.expr(
        "CASE WHEN state IS NULL THEN 'no_cohort' WHEN file_name IS NULL THEN 'no_file' "
        "ELSE reason END"
    )
    saved_df = parse_files(files_df).select(*COHORT_PAGE_KEYS, "file_name", "reason")
    return (
        trial_counts_df.join(broadcast_if_small(saved_df), COHORT_PAGE_KEYS, "left")
        .select(*COHORT_PAGE_KEYS, reason.alias("reason"), "trials", "first_trial_id")
        .filter("reason IS NOT NULL")
        .fillna("", COHORT_KEYS)
    )


def compute_nitrogen_drift(
    benchmarks: DataFrame, files_df: DataFrame, tolerance_pct: float = 5.0
) -> DataFrame:
    """Compare the saved nitrogen averages with the plot table's ``nitrogen_benchmarks``."""
    computed_df = benchmarks.unpivot(
        COHORT_KEYS, list(NITROGEN_MEANS), "metric", "computed"
    )
    saved_df = (
        extract_regional_values(
            parse_files(files_df).filter(F.col("page") == SETUP_PAGE)
        )
        .filter(F.col("metric").isin(*NITROGEN_MEANS))
        .selectExpr(*COHORT_KEYS, "metric", "regional_value AS saved")
    )
    status = (
        F.when(F.col("saved").isNull(), "not_saved")
        .when(F.col("computed").isNull(), "no_plots")
        .when(
            difference_with_tolerance(
                F.abs("drift"), F.abs("computed") * tolerance_pct / 100
            )
            > 0,
            "outdated",
        )
        .otherwise("ok")
    )
    return (
        computed_df.join(saved_df, COHORT_METRIC_KEYS, "full")
        .dropna(how="all", subset=["computed", "saved"])
        .withColumn("drift", difference_with_tolerance("saved", "computed"))
        .withColumn("status", status)
    )


def build_nitrogen_files(benchmarks: DataFrame) -> DataFrame:
    """Serialize ``nitrogen_benchmarks`` as one setup-page file per cohort."""
    file_name = F.lit(FILE_NAME_TEMPLATE % SETUP_PAGE)
    return benchmarks.select(
        *COHORT_KEYS,
        file_name.alias("file_name"),
        nitrogen_means_to_json().alias("content"),
    )


def parse_nitrogen_files(files_df: DataFrame) -> DataFrame:
    """Parse each cohort's three nitrogen means from the output of :func:`build_nitrogen_files`."""
    schema = ", ".join(f"{name} double" for name in NITROGEN_MEANS)
    means = F.from_json("content", schema, {"mode": "FAILFAST"})
    return (
        files_df.filter(parse_page_from_file_name() == SETUP_PAGE)
        .select(*COHORT_KEYS, means.alias("means"))
        .select(*COHORT_KEYS, "means.*")
    )


def with_computed_nitrogen(files_df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Replace all saved setup-page files with files built from the computed benchmarks."""
    return files_df.filter(parse_page_from_file_name() != SETUP_PAGE).unionByName(
        build_nitrogen_files(benchmarks)
    )


def page_benchmarks(facts_df: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute regional means of every numeric page metric, weighting trials equally."""
    trial_stats_df = facts_df.groupBy(*TRIAL_PAGE_KEYS, "metric").agg(
        F.avg("value").alias("regional_mean"),
        F.max("value").alias("mean_of_maxima"),
        F.avg(F.when(is_control(FULL_REGIME), F.col("value"))).alias("control_mean"),
    )
    mean_cols = ["regional_mean", "mean_of_maxima", "control_mean"]
    return (
        trial_stats_df.filter("regional_mean IS NOT NULL")
        .join(get_trial_cohorts(trials), "trial_id")
        .groupBy(*COHORT_PAGE_KEYS, "metric")
        .agg(
            F.count("*").alias("trials"),
            *(snap_to_zero(F.avg(name)).alias(name) for name in mean_cols),
        )
    )


def build_page_files(benchmarks: DataFrame) -> DataFrame:
    """Serialize :func:`page_benchmarks` as one file per cohort and page."""
    entry = F.struct(
        F.concat(F.lit(REGIONAL_PREFIX), "metric"), finite_or_null("regional_mean")
    )
    content = F.to_json(F.map_from_entries(F.sort_array(F.collect_list(entry))))
    file_name = F.format_string(FILE_NAME_TEMPLATE, "page")
    return benchmarks.groupBy(*COHORT_KEYS, file_name.alias("file_name")).agg(
        content.alias("content")
    )
