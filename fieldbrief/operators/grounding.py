"""Grounding checks that verify the figures in model output against its source data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.domain import (
    COHORT_PAGE_KEYS,
    COMPARISON_KIND,
    PAGE_KIND,
    TRIAL_PAGE_KEYS,
)
from fieldbrief.functions.columns import ColumnOrName, evaluate_once
from fieldbrief.functions.jsontext import parse_json_map
from fieldbrief.functions.numeric import TOLERANCE, parse_number
from fieldbrief.functions.prose import strip_headings
from fieldbrief.functions.text import figures
from fieldbrief.operators.benchmark_files import parse_files
from fieldbrief.operators.prompts import attach_cohort
from fieldbrief.operators.records import get_current_records
from fieldbrief.operators.skew import broadcast_if_small, join_groups


def extract_quoted_figures(text: ColumnOrName) -> Column:
    """Extract all figures from a text, excluding heading numbers."""
    return figures(strip_headings(text))


def find_unsupported_figures(text: ColumnOrName, source_figures: Column) -> Column:
    """Return the sorted, distinct figures in a text that are not in ``source_figures``."""
    return F.sort_array(F.array_except(extract_quoted_figures(text), source_figures))


def check_grounding(texts: DataFrame, page_records: DataFrame) -> DataFrame:
    """Return the figures in each page summary that are missing from the page's current record.

    Figures are extracted from both texts and records before the join.
    """
    quoted = _extract_figures_for_kind(texts, PAGE_KIND)
    sources = get_current_records(page_records).filter("record_json IS NOT NULL")
    sources = sources.join(
        quoted.select(TRIAL_PAGE_KEYS).distinct(), TRIAL_PAGE_KEYS, "semi"
    )
    sources = sources.select(
        *TRIAL_PAGE_KEYS, F.array_distinct(figures("record_json")).alias("given")
    )
    unsupported = evaluate_once(
        F.array_intersect("quoted", "given"),
        lambda supported: F.filter(
            "quoted", lambda figure: ~F.array_contains(supported, figure)
        ),
    )
    return (
        join_groups(quoted, sources, TRIAL_PAGE_KEYS, spread_by="file_id", salts=2)
        .withColumn("figure", F.explode(unsupported))
        .groupBy("file_id", "figure", *TRIAL_PAGE_KEYS)
        .agg(F.count("*").alias("mentions"))
    )


def trace_figures(
    texts: DataFrame,
    page_records: DataFrame,
    trials: DataFrame,
    benchmark_files: DataFrame,
) -> DataFrame:
    """Classify the ``origin`` of each distinct figure in each regional comparison.

    The origin is the first that applies: ``record`` or ``benchmark`` if that source contains the
    figure, ``unchecked`` if either source is not a JSON object, ``derivable`` if the figure is the
    rounded absolute or percent difference between any record value and any benchmark value, and
    otherwise ``unsupported``.
    """

    def extract_source_values(text_col: str, json_map: Column) -> Column:
        numbers = F.array_compact(F.transform(F.map_values(json_map), parse_number))
        return F.struct(
            F.array_distinct(figures(text_col)).alias("figures"),
            F.array_distinct(numbers).alias("numbers"),
        )

    quoted = _extract_figures_for_kind(texts, COMPARISON_KIND)
    parsed_files = parse_files(benchmark_files)
    pages = quoted.select(TRIAL_PAGE_KEYS).distinct()
    pages = pages.join(get_current_records(page_records), TRIAL_PAGE_KEYS, "left")
    record_values = extract_source_values(
        "record_json", parse_json_map("record_json")
    ).alias("own")
    records = attach_cohort(pages, trials, parsed_files).select(
        "trial_id", *COHORT_PAGE_KEYS, record_values
    )
    benchmark_values = extract_source_values("content", F.col("members")).alias(
        "regional"
    )
    benchmarks = parsed_files.select(*COHORT_PAGE_KEYS, benchmark_values)

    figure = F.col("figure")
    origin = (
        F.when(F.array_contains("own.figures", figure), "record")
        .when(F.array_contains("regional.figures", figure), "benchmark")
        .when(F.expr("own.numbers IS NULL OR regional.numbers IS NULL"), "unchecked")
        .when(
            _matches_any_difference(F.col("own.numbers"), F.col("regional.numbers")),
            "derivable",
        )
        .otherwise("unsupported")
    )
    decimals = F.length(F.regexp_extract(figure, r"\.(.*)", 1))
    return (
        join_groups(quoted, records, TRIAL_PAGE_KEYS, spread_by="file_id", salts=2)
        .join(broadcast_if_small(benchmarks), COHORT_PAGE_KEYS, "left")
        .withColumn("figure", F.explode("quoted"))
        .withColumns(
            {"size": figure.cast("double"), "slack": 0.5 * 10.0**-decimals + TOLERANCE}
        )
        .groupBy("file_id", "figure", *TRIAL_PAGE_KEYS, origin.alias("origin"))
        .agg(F.count("*").alias("mentions"))
        .select("file_id", "figure", *TRIAL_PAGE_KEYS, "mentions", "origin")
    )


def audit_reports(reports: DataFrame, texts: DataFrame) -> DataFrame:
    """For each ``call_id``, find the ``report`` figures missing from all of the trial's texts."""
    figure = F.explode_outer(F.array_distinct(extract_quoted_figures("report")))
    quoted = reports.select("call_id", "trial_id", figure.alias("figure"))
    source_figures = texts.select(
        "trial_id", F.explode(extract_quoted_figures("text")).alias("figure")
    ).distinct()
    unsupported = F.sort_array(
        F.collect_set(F.when(F.col("is_given").isNull(), F.col("figure")))
    )
    audited = (
        quoted.join(
            source_figures.withColumn("is_given", F.lit(True)),
            ["trial_id", "figure"],
            "left",
        )
        .groupBy("call_id", "trial_id")
        .agg(
            F.size(F.collect_set("figure")).alias("figures"),
            unsupported.alias("lacking"),
        )
    )
    source_counts = texts.groupBy("trial_id").agg(F.count("*").alias("source_files"))
    joined = join_groups(
        audited, source_counts, ["trial_id"], "left", spread_by="call_id", salts=2
    )
    return joined.selectExpr(
        "call_id",
        "trial_id",
        "zeroifnull(source_files) AS source_files",
        "bigint(figures) AS figures",
        "bigint(size(lacking)) AS unsupported",
        "array_join(lacking, '|') AS unsupported_figures",
        """CASE WHEN source_files IS NULL THEN 'no_source'
                WHEN size(lacking) > 0 THEN 'unsupported' ELSE 'grounded' END AS verdict""",
    )


def _extract_figures_for_kind(texts: DataFrame, kind: str) -> DataFrame:
    filtered = texts.filter(F.col("kind") == kind)
    return filtered.select(
        "file_id", *TRIAL_PAGE_KEYS, extract_quoted_figures("text").alias("quoted")
    )


def _matches_any_difference(
    record_numbers: Column, benchmark_numbers: Column
) -> Column:
    """Check whether ``size`` is within ``slack`` of any pairwise absolute or percent difference."""

    def matches_pair(value: Column, baseline: Column) -> Column:
        diff = F.abs(value - baseline)
        errors = (
            F.abs(candidate - F.col("size"))
            for candidate in (diff, F.try_divide(100 * diff, F.abs(baseline)))
        )
        return F.least(*errors) <= F.col("slack")

    return F.exists(
        record_numbers,
        lambda value: F.exists(
            benchmark_numbers, lambda baseline: matches_pair(value, baseline)
        ),
    )
