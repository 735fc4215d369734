"""Tests for grounding, deduplication and claim checks on synthetic summaries and reports."""

import itertools
import random
from unittest.mock import Mock

import pytest

from fieldbrief.domain import CUT_PERCENT_FIELD
from fieldbrief.functions import points
from fieldbrief.operators.similarity import find_similar_pairs
from fieldbrief.plans import texts
from tests.builders import make_benchmark_file, record, make_saved_file, trial
from tests.compare import assert_rows_equal, collect_rows
from tests.paraphrase_pairs import NON_PARAPHRASE_PAIRS, PARAPHRASE_PAIRS


def test_grounding_reports_only_numbers_missing_from_latest_record(spark, source_of):
    records = [
        record(1, 7, {"NTC: 100%N": "29000"}),
        record(1, 7, {"NTC: 100%N": "31200"}),
    ]
    summary = (
        "**1. Ground Truth**\nAt 100% N, 31,200.0 plants stood, not 29,000 or 29000."
    )
    source = source_of(
        page_records=records, summary_files=[make_saved_file(1, 7, summary)]
    )
    assert collect_rows(texts.check_grounding(spark, source), "figure", "mentions") == [
        ("29000", 2)
    ]


def test_lexicon_lookup_skips_unknown_words(monkeypatch):
    lexicon_spy = Mock(wraps=points._KNOWN)
    monkeypatch.setattr(points, "_KNOWN", lexicon_spy)
    points.parse_statement(
        "Grain yield beside the old gravel pit WENT UP by 3 bushels."
    )
    assert lexicon_spy.match.call_count == 2


def test_parse_statement_handles_capitalization():
    assert "maybe" in points.parse_statement("Yield may rise.").claim
    assert "maybe" not in points.parse_statement("Yield rose in May.").claim
    assert points.parse_statement("İzmir yield ROSE.") == points.parse_statement(
        "İzmir yield increased."
    )


def test_merges_paraphrases_and_keeps_distinct_findings(spark, source_of):
    paraphrase_pairs = [
        ("The sheet lists pH at 5.6.", "Overall, pH came in at 5.60."),
        ("The crew logged 31,200 for the stand.", "Emergence was 31200."),
        ("Azo outperformed the untreated check.", "In short, Azo beat the control!"),
        ("Growth remained patchy.", "- Growth stayed uneven."),
    ]
    distinct_pairs = [
        ("pH came in at 5.6.", "pH came in at 6.5."),
        ("The gap was 4.", "The gap was -4."),
        ("Azo beat the control.", "Zym beat the control."),
        ("Azo beat the control.", "The control beat Azo."),
        ("The stand was uniform.", "The stand was not uniform."),
        ("Yield rose from 200 to 210.", "Yield rose from 210 to 200."),
        ("Hail hurt the crop.", "Hail hurt the crop?"),
    ]
    pairs = paraphrase_pairs + distinct_pairs
    files = [
        make_saved_file(n, 1 + i, pair[i])
        for n, pair in enumerate(pairs)
        for i in (0, 1)
    ]
    expected = [
        (n, 1, first, 1, second) for n, (first, second) in enumerate(paraphrase_pairs)
    ]
    for n, pair in enumerate(distinct_pairs, start=len(paraphrase_pairs)):
        expected += [(n, 1 + i, pair[i], 0, None) for i in (0, 1)]
    deduped_df = texts.merge_paraphrased_statements(
        spark, source_of(summary_files=files)
    )
    assert_rows_equal(deduped_df.drop("kind", "page"), expected)


def test_merges_most_paraphrases_without_false_positives(spark, source_of):
    pairs = PARAPHRASE_PAIRS + NON_PARAPHRASE_PAIRS
    files = [
        make_saved_file(n, 1 + i, pair[i])
        for n, pair in enumerate(pairs)
        for i in (0, 1)
    ]
    deduped_df = texts.merge_paraphrased_statements(
        spark, source_of(summary_files=files)
    )
    merged_pairs = {
        pairs[n] for (n,) in collect_rows(deduped_df.filter("merged = 1"), "trial_id")
    }
    assert merged_pairs == set(PARAPHRASE_PAIRS[:25])


def test_replicating_corpus_does_not_change_merge_results(spark, source_of):
    pairs = (PARAPHRASE_PAIRS + NON_PARAPHRASE_PAIRS) * 30
    files = [
        make_saved_file(n, 1 + i, pair[i])
        for n, pair in enumerate(pairs)
        for i in (0, 1)
    ]
    deduped_df = texts.merge_paraphrased_statements(
        spark, source_of(summary_files=files)
    )
    merged_pairs = [
        pairs[n] for (n,) in collect_rows(deduped_df.filter("merged = 1"), "trial_id")
    ]
    assert sorted(merged_pairs) == sorted(PARAPHRASE_PAIRS[:25] * 30)


def test_statement_merges_into_first_retained_statement_that_subsumes_it(
    spark, source_of
):
    statements = [
        "Yield rose and moisture fell.",
        "Yield rose sharply and moisture fell slightly.",
        "Moisture dropped while yield climbed sharply.",
        "Moisture dropped and yield went up.",
    ]
    files = [make_saved_file(1, page, text) for page, text in enumerate(statements)]
    deduped_df = texts.merge_paraphrased_statements(
        spark, source_of(summary_files=files)
    )
    assert_rows_equal(
        deduped_df.select("statement", "merged", "other_wording"),
        [(statements[0], 1, statements[3]), (statements[1], 1, statements[2])],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_prefix_filter_matches_brute_force_similarity_join(spark, threshold):
    rng = random.Random(4)
    vocabulary = [
        (rng.random(), f"term {n}", rng.choice([0, 0.25, 1, 3]) / 1) for n in range(12)
    ]
    rows = [(n % 3, n, list(set(rng.choices(vocabulary, k=n % 7)))) for n in range(240)]

    def is_similar(left: set, right: set) -> bool:
        shared_weight, union_weight = (
            sum(term[2] for term in terms) for terms in (left & right, left | right)
        )
        return union_weight > 0 and shared_weight >= threshold * union_weight

    expected = [
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(rows, 2)
        if a[0] == b[0] and is_similar(set(a[2]), set(b[2]))
    ]
    schema = "part int, id int, terms array<struct<frequency double, term string, weight double>>"
    pairs_df = find_similar_pairs(
        spark.createDataFrame(rows, schema), ["part"], threshold
    )
    assert len(expected) > 10
    assert_rows_equal(
        pairs_df.select("part", "earlier.id", pairs_df.later.id), expected
    )


def test_merge_ignores_boilerplate_common_to_all_texts(spark, source_of):
    template = (
        "As ever, the gauge read {0} for pH. The clerk wrote {0} for pH. CEC was {0}."
    )
    template += " Then hail hit Azo 2. Then frost hit Azo 2."
    files = [make_saved_file(n, 3, template.format(n)) for n in range(60)]
    for file_count, expected_per_file in ((1, 5), (60, 4)):
        deduped_df = texts.merge_paraphrased_statements(
            spark, source_of(summary_files=files[:file_count])
        )
        assert deduped_df.count() == file_count * expected_per_file


def test_merge_preserves_total_count_and_removes_more_than_exact_dedupe(
    spark, typical_source
):
    deduped_rows = texts.dedupe_statements(spark, typical_source).collect()
    merged_rows = texts.merge_paraphrased_statements(spark, typical_source).collect()
    assert sum(row.merged + 1 for row in merged_rows) == sum(
        row.occurrences for row in deduped_rows
    )
    merged_keys, deduped_keys = (
        {(r.trial_id, r.kind, r.statement) for r in rows}
        for rows in (merged_rows, deduped_rows)
    )
    assert merged_keys < deduped_keys


def test_claims_are_verified_against_trial_data(spark, source_of):
    expected = {
        "Yield was above the regional average.": "above_region yield supported",
        "Yield exceeded the regional average.": "above_region yield supported",
        "Yield was not below average.": "not_below_region yield supported",
        "The site is in line with its peers.": "like_region yield contradicted",
        "Moisture ran below average.": "below_region moisture unverifiable",
        "Moisture was above average while yield held.": "above_region moisture unverifiable",
        "Potassium was above the regional average.": "above_region potassium contradicted",
        "CEC was below the regional average.": "below_region cec supported",
        "Root mass was above average.": "above_region None unverifiable",
        "CEC was fair but below average.": "below_region cec supported",
        "Yield and CEC were above average.": (
            "above_region yield supported, above_region cec contradicted"
        ),
        "pH was below average, but Zym beat the control.": (
            "below_region ph supported, beats_control yield contradicted"
        ),
        "Azo outperformed the untreated check.": "beats_control yield supported",
        "Zym trailed the control.": "trails_control yield supported",
        "There was no harm to emergence.": "no_harm stand contradicted",
        "Azo did no harm to emergence.": "no_harm stand supported",
        "The product had no adverse effect on emergence.": "no_harm stand contradicted",
        "Emergence was not negatively affected.": "no_harm stand contradicted",
        "The stand was patchy.": "uneven stand supported",
        "No replanting was needed.": "adequate_stand stand supported",
        "The nitrogen cut was more aggressive than the region.": (
            "above_region nitrogen_cut supported"
        ),
        "This trial was more conservative than its peers.": (
            "below_region nitrogen_cut contradicted"
        ),
        "pH was 7.1 here, while nearby sites averaged 6.5.": "above_region ph contradicted",
    }
    non_claims = [
        "Was yield above average?",
        "Yield may be below average.",
        "Bring the map.",
    ]
    harvest = {
        "NTC: N 100%_yeild": 220,
        "Azo: N 100%_yeild": 230,
        "Zym: N 100%_yeild": 210,
    }
    harvest["NTC: N 100%_moisture"] = 15
    stand_counts = {"NTC: 100%N": "32000", "Azo: 100%N": "31900", "Zym: 100%N": "28000"}
    soil = {
        "pH": 6.1,
        "Nitrate (lbs)": 90,
        "Potassium (K) (ppm)": 100,
        "CEC (meq/100g)": 9,
    }
    regional_soil = {
        "pH": 6.5,
        "Nitrate (lbs)": 50,
        "Potassium (K) (ppm)": 150,
        "CEC (meq/100g)": 14,
    }
    content_by_page = {
        16: harvest,
        7: stand_counts,
        3: soil,
        1: {CUT_PERCENT_FIELD: -25},
    }
    source = source_of(
        summary_files=[
            make_saved_file(1, 16, " ".join([*expected, *non_claims]), "comparison")
        ],
        page_records=[
            record(1, page, content) for page, content in content_by_page.items()
        ],
        trials=[trial(1, target_stand=34_000)],
        comparative_files=[
            make_benchmark_file(16, {"Regional_Avg_Full_N_Yield": 200}),
            make_benchmark_file(
                3,
                {f"Regional_Avg_{key}": value for key, value in regional_soil.items()},
            ),
            make_benchmark_file(1, {"avg_percent_of_n_reduced": -20}),
        ],
    )
    claims_by_statement = {}
    for row in texts.check_report_claims(spark, source).orderBy("clause_no").collect():
        claims_by_statement.setdefault(row.statement, []).append(
            f"{row.claim} {row.topic} {row.verdict}"
        )
    assert {
        statement: ", ".join(claims)
        for statement, claims in claims_by_statement.items()
    } == expected
