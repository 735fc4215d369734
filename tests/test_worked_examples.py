"""Small synthetic cases with expected results computed by hand, independently of the jobs' SQL."""

import datetime
import hashlib
import math

from fieldbrief.domain import (
    CUT_BY_TREATMENT_FIELD,
    FULL_RATE_FIELD,
    REDUCED_RATE_FIELD,
)
from fieldbrief.models.stand_ins import build_chat_reply
from fieldbrief.plans import benchmarks, findings, records, standings, texts, treatments
from tests.builders import (
    make_benchmark_file,
    make_logged_call,
    plot,
    record,
    make_saved_file,
    style,
    trial,
)
from tests.compare import assert_rows_equal


def test_comparison_numbers_are_traced_to_their_origin(spark, source_of):
    text = "Nitrate was 60.0 against 48: a gap of 12, or 25%. So 60, not 77."
    source = source_of(
        summary_files=[
            make_saved_file(1, 3, text, "comparison"),
            make_saved_file(1, 4, "5", "comparison"),
        ],
        page_records=[record(1, 3, {"Nitrate": 60})],
        comparative_files=[make_benchmark_file(3, {"Nitrate": 48})],
        trials=[trial(1)],
    )
    assert_rows_equal(
        texts.trace_comparison_figures(spark, source).select(
            "figure", "mentions", "origin"
        ),
        [("60", 2, "record"), ("48", 1, "benchmark"), ("12", 1, "derivable")]
        + [("25", 1, "derivable"), ("77", 1, "unsupported"), ("5", 1, "unchecked")],
    )


def test_report_audit_uses_only_summaries_from_same_trial(spark, source_of):
    report_by_trial = {
        1: "Yield 210.50, stand 31,000, pH 7 and 10.",
        2: "pH 7.",
        3: "pH 7.",
    }
    source = source_of(
        model_calls=[
            make_logged_call(n, build_chat_reply(text), trial_id=n)
            for n, text in report_by_trial.items()
        ],
        summary_files=[
            make_saved_file(1, 9, "210.5"),
            make_saved_file(1, 7, "31000"),
            make_saved_file(2, 3, "7"),
        ],
    )
    assert_rows_equal(
        texts.audit_final_reports(spark, source).drop("call_id"),
        [(1, 2, 4, 2, "10|7", "unsupported"), (2, 1, 1, 0, "", "grounded")]
        + [(3, 0, 1, 1, "7", "no_source")],
    )


def test_map_column_averages_include_duplicate_rows(spark, source_of):
    duplicate_plot = plot(1, **{CUT_BY_TREATMENT_FIELD: {"A": -30, "B": math.nan}})
    source = source_of(
        plots=[
            duplicate_plot,
            duplicate_plot,
            plot(2, **{CUT_BY_TREATMENT_FIELD: {"A": -60}}),
        ]
    )
    averages_df = benchmarks.map_column_averages(spark, source)
    assert_rows_equal(
        averages_df, [("MN", "Corn", "A", 3, -40), ("MN", "Corn", "B", 0, None)]
    )


def test_product_margins_roll_up_from_state_to_network(spark, source_of):
    margins = {1: 4, 2: -2, 3: 1}
    plots = [plot(n, "NTC", "reduced", grain=200) for n in margins]
    plots += [
        plot(n, "A", "reduced", grain=200 + margin) for n, margin in margins.items()
    ]
    source = source_of(plots=plots, trials=[trial(1), trial(2), trial(3, "IA")])
    assert_rows_equal(
        treatments.product_performance(spark, source).drop("product"),
        [
            ("state", "Corn", "MN", 2, 1, 1, 1, 18**0.5),
            ("state", "Corn", "IA", 1, 1, 0, 1, None),
        ]
        + [
            ("crop", "Corn", "ALL", 3, 2, 1, 1, 3),
            ("network", "ALL", "ALL", 3, 2, 1, 1, 3),
        ],
    )


def test_output_contract_checks_length_sections_and_bullets(spark, source_of):
    complete_text = (
        "**1. Ground Truth**\nA.\n## Technical Understanding\nB.\nSALES TAKEAWAY:\nC."
    )
    source = source_of(
        summary_files=[
            make_saved_file(1, 3, complete_text),
            make_saved_file(2, 3, complete_text, "comparison"),
        ]
        + [make_saved_file(3, 3, "Ground Truth\n - a list")],
        comparison_templates=[
            {"page": 3, "template": "", "min_words": 5, "max_words": 10}
        ],
    )
    assert_rows_equal(
        texts.check_output_contract(spark, source).drop("file_id", "kind", "page"),
        [(1, 11, True, 0, False, True), (2, 11, False, 0, False, False)]
        + [(3, 5, True, 2, True, False)],
    )


def test_quality_report_counts_numeric_missing_and_text_values(spark, source_of):
    values = [6.1, " 7", "N/A", None, "low", "acid", "low ", "acid"]
    source = source_of(
        page_records=[record(n, 3, {"pH": value}) for n, value in enumerate(values)]
    )
    report_df = records.measure_quality_report(spark, source)
    assert_rows_equal(report_df, [(3, "pH", 8, 2, 2, 4, 6.1, 7, "acid")])


def test_stand_count_is_compared_with_target_region_and_control(spark, source_of):
    stands_by_trial = {
        1: {"NTC: 100%N": "30300", "A: 100%N": "29700"},
        2: {"NTC: 100%N": 34_000},
    }
    source = source_of(
        page_records=[record(n, 7, content) for n, content in stands_by_trial.items()],
        trials=[trial(1, target_stand=40_000), trial(2)],
    )
    assert_rows_equal(
        findings.stand_count_findings(spark, source),
        [
            (1, 30_000, 2, True, -25, -6.25, True, 1),
            (2, 34_000, 0, True, None, 6.25, None, 0),
        ],
    )


def test_fertilizer_program_is_compared_with_regional_average(spark, source_of):
    def make_program(reduced_n: float, full_p: float, reduced_p: float) -> dict:
        totals = {"100%N_N": 200, "N Reduced_N": reduced_n}
        totals |= {"100%N_P": full_p, "N Reduced_P": reduced_p}
        return {f"NTC: {key}_Total_lb_ac": total for key, total in totals.items()}

    source = source_of(
        page_records=[
            record(1, 5, make_program(140, 60, 60)),
            record(2, 5, make_program(180, 30, 50)),
        ],
        trials=[trial(1), trial(2)],
    )
    assert_rows_equal(
        findings.fertilizer_program_findings(spark, source),
        [(1, 200, 140, -30, "aggressive", 10, None, None, True)]
        + [(2, 200, 180, -10, "conservative", -10, None, None, False)],
    )


def test_detects_missing_and_outdated_benchmark_files(spark, source_of):
    saved_averages = {"avg_full_rate_n_applied": 210, "avg_reduced_rate_n_applied": 151}
    source = source_of(
        trials=[trial(1), trial(2)],
        page_records=[record(n, page, {}) for n in (1, 2) for page in (1, 3, 4)]
        + [record(9, 3, {})],
        plots=[plot(1, **{FULL_RATE_FIELD: 200, REDUCED_RATE_FIELD: 160})]
        + [plot(3, state="IA", **{FULL_RATE_FIELD: 180})],
        comparative_files=[
            make_benchmark_file(1, saved_averages),
            make_benchmark_file(3, {}),
        ],
    )
    assert_rows_equal(
        benchmarks.benchmark_coverage(spark, source),
        [("MN", "Corn", 3, "empty", 2, 1), ("MN", "Corn", 4, "no_file", 2, 1)]
        + [("", "", 3, "no_cohort", 1, 9)],
    )
    assert_rows_equal(
        benchmarks.benchmark_drift(spark, source).select(
            "state", "computed", "drift", "status"
        ),
        [
            ("MN", 200, 10, "ok"),
            ("MN", 160, -9, "outdated"),
            ("IA", 180, None, "not_saved"),
        ],
    )
