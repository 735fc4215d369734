"""Tests for tone checks on final reports. All reports and style briefs are synthetic."""

import pytest
from pyspark.sql import functions as F

from fieldbrief.learning.voices import fit_tone_classifier, load_builtin_examples
from fieldbrief.models.stand_ins import build_chat_reply
from fieldbrief.plans import texts
from tests.builders import make_logged_call, build_dataframe, style
from tests.compare import assert_rows_equal, collect_rows
from tests.labelled_reports import LABELLED_REPORTS, HELD_OUT_REPORTS

BRIEFS = {
    "briefing": "Stay neutral.",
    "marketing": "Tell a dealer why it matters.",
    "quantified": "Back each claim with a figure.",
    "verdict": "Say if the site did better than its region.",
}
PROMOTIONAL_TEXT = "Call your dealer and watch your returns soar!"
HEDGING_TEXT = "It may help, or it could hurt."


def run_tone_check(
    spark, reports: list[tuple[str | None, str]], briefs=BRIEFS, **options
):
    calls = [
        make_logged_call(n, build_chat_reply(text), trial_id=n)
        for n, (_, text) in enumerate(reports)
    ]
    style_col = F.lit([name for name, _ in reports]).cast("array<string>")[
        F.col("trial_id")
    ]
    source = {
        "model_calls": build_dataframe("model_calls", calls * 2).withColumn(
            "style", style_col
        ),
        "report_styles": build_dataframe(
            "report_styles", [style(name, prompt=BRIEFS[name]) for name in briefs]
        ),
    }
    return texts.check_report_tone(spark, source, **options)


def test_report_is_checked_against_its_own_style(spark):
    cases = [
        ("briefing", "Sales Takeaway\nYield was 212 bu/ac.", None, None),
        (
            "briefing",
            "The stand was excellent. Results are not guaranteed.",
            None,
            None,
        ),
        (
            "briefing",
            f"Yield was 212. {PROMOTIONAL_TEXT}",
            "sales_language",
            PROMOTIONAL_TEXT,
        ),
        ("briefing", "Ground Truth", None, None),
        ("marketing", PROMOTIONAL_TEXT, None, None),
        ("marketing", HEDGING_TEXT, "too_hedged", HEDGING_TEXT),
        (
            "marketing",
            "A guaranteed 212 bu/ac.",
            "overclaiming",
            "A guaranteed 212 bu/ac.",
        ),
        ("quantified", "Yield was fine.", "too_few_figures", None),
        ("verdict", "Yield was fine.", "no_verdict", None),
    ]
    result_df = run_tone_check(spark, [case[:2] for case in cases])
    assert_rows_equal(
        result_df.select("trial_id", "style", "problem", "evidence", "is_flagged"),
        [
            (n, name, *expected, expected[0] is not None)
            for n, (name, _, *expected) in enumerate(cases)
        ],
    )


def test_report_with_unknown_style_passes_only_if_it_meets_every_brief(spark):
    cases = [
        (f"Trial briefing\n{PROMOTIONAL_TEXT}", None, "sales_language"),
        ("Yield was 212, above the regional average.", False, None),
        ("Yield was 212.", None, "no_verdict"),
        ("A gain of 9 bu/ac is guaranteed.", True, "overclaiming"),
    ]
    reports = [(None, case[0]) for case in cases]
    assert_rows_equal(
        run_tone_check(spark, reports).select("trial_id", "is_flagged", "problem"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )
    for options in ({"briefs": ["briefing"]}, {"style": "briefing"}):
        flags_df = run_tone_check(spark, reports, **options).select(
            "trial_id", "is_flagged"
        )
        assert_rows_equal(flags_df, enumerate([True, False, False, True]))


@pytest.mark.parametrize(
    ("reports", "recall"), [(LABELLED_REPORTS, 0.75), (HELD_OUT_REPORTS, 0.7)]
)
def test_precision_and_recall_on_reports_outside_training_set(spark, reports, recall):
    training_sentences = [
        sentence
        for (sentence,) in collect_rows(load_builtin_examples(spark), "sentence")
        if sentence.endswith(".")
    ]
    assert not any(
        sentence in text for sentence in training_sentences for *_, text in reports
    )

    result_df = run_tone_check(spark, [(name, text) for name, _, text in reports])
    predicted = set(collect_rows(result_df.filter("is_flagged"), "trial_id", "problem"))
    expected = {(n, problem) for n, (_, problem, _) in enumerate(reports) if problem}
    assert len(predicted & expected) >= 0.85 * len(predicted)
    assert len(predicted & expected) >= recall * len(expected)


def test_neutral_reports_across_network_are_not_flagged_as_overclaiming(
    spark, typical_source
):
    result_df = texts.check_report_tone(spark, typical_source, style="marketing")
    assert (
        result_df.count() > 50
        and result_df.filter("problem = 'overclaiming'").isEmpty()
    )


def test_classifier_supports_custom_training_examples(spark):
    training_rows = [
        ("Kaufen Sie jetzt.", "sales"),
        ("Jetzt kaufen und sparen.", "sales"),
    ]
    training_rows += [
        ("Der Ertrag war gut.", "plain"),
        ("Der Boden war nass.", "plain"),
    ]
    examples_df = spark.createDataFrame(training_rows, "sentence string, voice string")
    reports = [
        ("briefing", "Der Bestand war dicht."),
        ("briefing", "Sparen Sie jetzt."),
    ]
    flags_df = run_tone_check(spark, reports, examples=examples_df).select(
        "trial_id", "is_flagged"
    )
    assert_rows_equal(flags_df, [(0, False), (1, True)])
    with pytest.raises(ValueError, match="voice is one of"):
        fit_tone_classifier(examples_df.withColumn("voice", F.lit("loud")))
