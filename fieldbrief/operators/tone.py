"""Check that a final report's tone matches the tone requested by its style prompt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.functions.columns import record
from fieldbrief.functions.prose import statements_of
from fieldbrief.functions.text import NUMBER_PATTERN, first_match, word_count
from fieldbrief.learning.voices import predict_tones
from fieldbrief.operators.skew import broadcast_if_small

# Keyword patterns that identify the tone a style prompt requests. The first matching tone is used.
TONE_CUES = {
    "neutral": "neutral|objective|factual|not a sales pitch",
    "verdict": "better than|worse than|above average|below average|verdict",
    "quantified": "figures?|metrics?|numbers?|quantitative",
    "persuasive": "dealers?|persuasive|marketing|sales|benefits?",
}

# The maximums are fractions of a report's sentences; the minimum is numeric values per 100 words.
MAX_NEUTRAL_SALES = 0.03
MAX_PERSUASIVE_HEDGES = 0.34
MIN_QUANTIFIED_FIGURES = 2.0

_EVIDENCE_COLUMNS = [
    "sales_evidence",
    "hype_evidence",
    "hedge_evidence",
    "standing_evidence",
]


def measure_tone(reports_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Replace each distinct row's ``report`` with the fraction of its sentences per tone label.

    A sentence gets a label if the probability predicted from ``weights_df`` exceeds 0.5; hype also
    counts as sales language. The highest-scoring such sentence is kept as the label's evidence.
    """
    keys = reports_df.drop("report").columns
    exploded_sentences = F.posexplode_outer(statements_of("report")).alias(
        "position", "sentence"
    )
    sentences_df = predict_tones(
        reports_df.select(*keys, exploded_sentences), weights_df
    )

    def build_label_aggs(label: str) -> list[Column]:
        has_label = F.col(label) > 0.5
        top_sentence = F.max(
            F.when(has_label, F.struct(F.round(label, 9), "sentence"))
        )["sentence"]
        share = F.count_if(has_label) / F.count("*")
        return [share.alias(f"{label}_share"), top_sentence.alias(f"{label}_evidence")]

    total_words = F.zeroifnull(F.sum(word_count("sentence")))
    total_numbers = F.sum(F.regexp_count("sentence", F.lit(NUMBER_PATTERN)))
    return (
        sentences_df.withColumn("sales", F.expr("sales + hype"))
        .groupBy(keys)
        .agg(
            total_words.alias("words"),
            F.zeroifnull(F.try_divide(100 * total_numbers, total_words)).alias(
                "figure_rate"
            ),
            *(
                agg
                for label in ("sales", "hype", "hedge", "standing")
                for agg in build_label_aggs(label)
            ),
        )
    )


def check_tone(tone_metrics_df: DataFrame, styles_df: DataFrame) -> DataFrame:
    """Validate each row from :func:`measure_tone` against the tone its ``style`` requests.

    ``problem`` names the violation, ``evidence`` quotes the sentence that best shows it, and
    ``unfit_for`` lists every tone used by a style that the report would fail. Overclaiming fails
    every style.

    A report with a null or unknown style is checked against all styles. ``is_flagged`` is true if
    it fails all of them and false if it fails none. Otherwise the flag is null, and ``problem`` is
    the first possible violation.
    """
    style_tones_df = styles_df.select(
        "style", first_match("prompt", TONE_CUES).alias("tone")
    )
    active_tones = {
        row.tone for row in style_tones_df.select("tone").distinct().collect()
    }

    def build_violation(
        tone: str | None, problem: str, evidence_col: str | None, condition: Column
    ) -> Column:
        evidence = F.col(evidence_col) if evidence_col else F.lit(None).cast("string")
        violation = record(
            tone=F.lit(tone).cast("string"), problem=F.lit(problem), evidence=evidence
        )
        return F.when(
            condition & F.lit(tone is None or tone in active_tones), violation
        )

    overclaiming = build_violation(
        None, "overclaiming", "hype_evidence", F.col("hype_share") > 0
    )
    exceeds_sales_limit = F.col("sales_share") > MAX_NEUTRAL_SALES
    exceeds_hedge_limit = F.col("hedge_share") > MAX_PERSUASIVE_HEDGES
    violations = F.array(
        build_violation(
            "neutral", "sales_language", "sales_evidence", exceeds_sales_limit
        ),
        build_violation(
            "persuasive", "too_hedged", "hedge_evidence", exceeds_hedge_limit
        ),
        build_violation(
            "quantified",
            "too_few_figures",
            None,
            F.col("figure_rate") < MIN_QUANTIFIED_FIGURES,
        ),
        build_violation("verdict", "no_verdict", None, F.col("standing_share") == 0),
    )
    is_known_style = F.col("brief").isNotNull()
    applicable_violations = F.filter(
        "faults", lambda x: ~is_known_style | (x["tone"] == F.col("brief.tone"))
    )
    is_conclusive = (
        is_known_style
        | F.col("first.tone").isNull()
        | (F.size("faults") == len(active_tones))
    )
    style_lookup_df = style_tones_df.select("style", F.struct("tone").alias("brief"))
    return (
        tone_metrics_df.join(broadcast_if_small(style_lookup_df), "style", "left")
        .withColumn("faults", F.array_compact(violations))
        .withColumn("first", F.coalesce(overclaiming, F.get(applicable_violations, 0)))
        .select(
            *tone_metrics_df.drop(*_EVIDENCE_COLUMNS).columns,
            "brief.tone",
            "first.problem",
            "first.evidence",
            F.when(F.col("first").isNull(), False)
            .when(is_conclusive, True)
            .alias("is_flagged"),
            F.array_join("faults.tone", ", ").alias("unfit_for"),
        )
    )
