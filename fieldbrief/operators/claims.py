"""Validate the claims in comparison texts against each trial's data.

Statements are split into clauses, and each clause is matched to at most one *claim*, such as
``above_region``. Negation maps a claim to its opposite. A claim's *topic* is the key in the trial's
records that the clause mentions. A clause with no explicit subject, such as "the site was above
average", defaults to its page's main topic. If the subject is not in the records, the claim is
unverifiable.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief import domain
from fieldbrief.domain import (
    ARM_KEYS,
    COHORT_PAGE_KEYS,
    COMPARISON_KIND,
    CUT_PERCENT_FIELD,
    TRIAL_PAGE_KEYS,
)
from fieldbrief.functions.agronomy import (
    UNIFORMITY_THRESHOLD_PCT,
    control_value,
    is_control,
)
from fieldbrief.functions.columns import (
    evaluate_once,
    select_non_null,
    record,
    translate,
)
from fieldbrief.functions.numeric import (
    difference_with_tolerance,
    finite_or_null,
    percent_difference,
    percent_of,
)
from fieldbrief.functions.text import NUMBER_PATTERN, find_all, first_match
from fieldbrief.operators.benchmark_files import (
    REGIONAL_PREFIX,
    parse_files,
    extract_regional_values,
)
from fieldbrief.operators.benchmarks import NITROGEN_MEANS
from fieldbrief.operators.records import extract_page_facts
from fieldbrief.operators.regimes import Regimes
from fieldbrief.operators.skew import broadcast_if_small, join_groups
from fieldbrief.operators.texts import split_statements


class ClaimRule(NamedTuple):
    """A claim's regex, the SQL expression and predicate that validate it, and its negated name."""

    wording: str
    figure: str
    holds_if: str
    opposite: str | None = None


_DETERMINERS = "(?:(?:the|its|their|that of) )*"
_REGION = f"{_DETERMINERS}(?:(?:regional|state|local|region s) )?(?:average|mean|region|peers|benchmark)"
_CONTROL = f"{_DETERMINERS}(?:untreated )?(?:control|check|ntc)"
_HIGHER = r"(?:above|exceed\w*|surpass\w*|(?:higher|greater|more|larger|bigger)(?: \w+){0,2} than)"
_LOWER = r"(?:below|short of|(?:lower|less|smaller)(?: \w+){0,2} than)"
_OUTPERFORMS = (
    r"(?:beats?|outperform\w*|ahead of|(?:better|stronger)(?: \w+){0,2} than)"
)
_UNDERPERFORMS = r"(?:trail\w*|lag(?:ged|s)?(?: behind)?|behind|underperform\w*|(?:worse|weaker) than)"
_SIMILAR = r"(?:match\w*|in line with|on (?:a )?par with|(?:similar|comparable|close|equal) to)"
_CROP_CONTEXT = "(?=$| (?:stand|growth|yield|crop|across|between|among|throughout))"
_UNEVEN = f"(?:uneven|patchy|variable){_CROP_CONTEXT}"
_UNIFORM = f"(?:uniform|consistent){_CROP_CONTEXT}"
_HARM = (
    r"(?:harm|hurt|damag|injur|penalt)\w*"
    r"|(?:advers|negativ|detriment)\w* (?:effect|affect|impact)\w*"
)

# Order matters: the first matching rule applies. "Similar" means within 5% of the region or 3% of
# the control. A stand more than 25% below its target would need replanting.
CLAIM_RULES = {
    "harm": ClaimRule(_HARM, "worst_gain_pct", "< -3", "no_harm"),
    "inadequate_stand": ClaimRule(
        r"replant\w*", "facts.target_pct", "< -25", "adequate_stand"
    ),
    "adequate_stand": ClaimRule(
        "(?:adequate|full) stand", "facts.target_pct", ">= -25"
    ),
    "above_region": ClaimRule(f"{_HIGHER} {_REGION}", "facts.region_pct", "> 0"),
    "below_region": ClaimRule(f"{_LOWER} {_REGION}", "facts.region_pct", "< 0"),
    "beats_region": ClaimRule(
        f"{_OUTPERFORMS} {_REGION}", "facts.region_pct * direction", "> 0"
    ),
    "trails_region": ClaimRule(
        f"{_UNDERPERFORMS} {_REGION}", "facts.region_pct * direction", "< 0"
    ),
    "like_region": ClaimRule(
        f"{_SIMILAR} {_REGION}", "facts.region_pct", "BETWEEN -5 AND 5"
    ),
    "above_control": ClaimRule(f"{_HIGHER} {_CONTROL}", "margin_pct", "> 0"),
    "below_control": ClaimRule(f"{_LOWER} {_CONTROL}", "margin_pct", "< 0"),
    "beats_control": ClaimRule(
        f"{_OUTPERFORMS} {_CONTROL}", "margin_pct * direction", "> 0"
    ),
    "trails_control": ClaimRule(
        f"{_UNDERPERFORMS} {_CONTROL}", "margin_pct * direction", "< 0"
    ),
    "like_control": ClaimRule(
        f"{_SIMILAR} {_CONTROL}", "margin_pct", "BETWEEN -3 AND 3"
    ),
    "uneven": ClaimRule(_UNEVEN, "facts.spread_pct", f">= {UNIFORMITY_THRESHOLD_PCT}"),
    "uniform": ClaimRule(_UNIFORM, "facts.spread_pct", f"< {UNIFORMITY_THRESHOLD_PCT}"),
}

# Map metric synonyms to canonical terms. Applied to both free text and record keys.
_NITROGEN_REDUCTION_TOPIC = "nitrogen cut"
_CANONICAL_TERMS = {
    r"out ?yield\w*": "yield beat",
    r"y[ie]{2}ld(?:s|ed)?": "yield",
    "emergence|(?:plant )?population|stand counts?": "stand",
    r"replant\w*": "stand replanted",
    "vigour|biomass|fresh weight(?! diff)|^percent diff$": "vigor",
    "om": "organic matter",
    "sulphur": "sulfur",
    "tissue (?=nitrogen|phosphorus|sulfur)(.)\\w+": "tissue $1",
    "tissue potassium": "tissue k",
    "(?:(?:nitrogen|n) )?(?:cut|reduction)(?: strategy)?": _NITROGEN_REDUCTION_TOPIC,
    "more aggressive|less conservative|deeper": f"{_NITROGEN_REDUCTION_TOPIC} higher",
    "more (?:conservative|cautious)|less aggressive|milder": f"{_NITROGEN_REDUCTION_TOPIC} lower",
}
_BENCHMARK_METRICS = {"Full_N_Yield": "yield", "Moisture": "moisture", "Stand": "stand"}
_MAIN_TOPIC_BY_PAGE = {
    domain.SETUP_PAGE: _NITROGEN_REDUCTION_TOPIC,
    domain.SOIL_PAGE: "nitrate",
    domain.TISSUE_PAGE: "tissue n",
    domain.SOIL_REPLICATES_PAGE: "total nitrate",
    domain.STAND_PAGE: "stand",
    domain.FRESH_WEIGHT_PAGE: "vigor",
    domain.TISSUE_BY_ARM_PAGE: "n percent",
    domain.HARVEST_PAGE: "yield",
}

# Words ignored when detecting a subject: function words and generic trial or product terms.
_STOP_WORDS = (
    """a across all also an any are as at be been by came caused clearly crop did do
    does far field had has have in is it its levels needed on overall performed plots product
    products ran remained results showed site slightly stayed strips the there they this to treated
    treatment treatments trial was well were with""".split()
)

_CLAUSE_DELIMITER = r"(?i),? (?:and|but|while|whereas|although|though|yet) |[,;] "
_SHARED_PREDICATE = (
    r"(?i)^(\w+(?: \w+)?) and (\w+(?: \w+)?) (?:were|are) (?:both )?([^,;.]+)"
)
_NEGATION = r"\b(?:no|not|never|without|nor|neither|failed to|\w+n t)\b"
_HEDGE_OR_QUESTION = r"(?i)\?\W*\z|\b(?:whether|if|may|might|could|would|should)\b"
_STANDALONE_NUMBER = rf"(?<![\w/.])-?{NUMBER_PATTERN}(?!%?\p{{L}})"
_REGION_MENTION = r"(?i)\b(?:region\w*|peers?|nearby|neighbou?r\w*|benchmark|elsewhere|state average)\b"


def check_claims(
    texts: DataFrame,
    page_records: DataFrame,
    trials: DataFrame,
    benchmark_files: DataFrame,
    regimes: Regimes,
) -> DataFrame:
    """Return one row per comparison claim: ``supported``, ``contradicted`` or ``unverifiable``.

    ``observed_pct`` is the value the verdict is based on: the difference from the region, control
    or target, or the spread within the trial.
    """
    comparisons = texts.filter(F.col("kind") == COMPARISON_KIND)
    records = page_records.join(
        comparisons.select("trial_id").distinct(), "trial_id", "semi"
    )
    evidence = _evidence(records, trials, benchmark_files, regimes)
    claims = _extract_claims(split_statements(comparisons))
    claims_with_evidence = join_groups(
        claims, evidence, ["trial_id"], "left", spread_by="file_id", salts=2
    )
    return _with_verdict(_with_topic_facts(claims_with_evidence)).select(
        "file_id",
        (F.col("position") + 1).alias("statement_no"),
        "clause_no",
        *TRIAL_PAGE_KEYS,
        "statement",
        "claim",
        F.replace("facts.label", F.lit(" "), F.lit("_")).alias("topic"),
        "observed_pct",
        "verdict",
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, strip punctuation and units, and map synonyms to canonical terms."""
    text = F.regexp_replace(F.lower(text), r"(?<![\w%])([npks])%", "tissue $1")
    text = F.regexp_replace(text, r"\([^)]*\)|(?<![a-z])lbs?(?:[ _/]ac)?(?![a-z])", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in _CANONICAL_TERMS.items():
        text = F.regexp_replace(text, rf"\b(?:{pattern})\b", replacement)
    return text


def _extract_claims(statements: DataFrame) -> DataFrame:
    """Return one row per ``clause`` that makes a ``claim``, with an ``is_negated`` flag.

    A statement that only quotes a site value and a regional value is treated as an implicit
    ``above_region`` or ``below_region`` claim.
    """
    statement = F.col("statement")
    segments = F.split(
        statement, f"{_CLAUSE_DELIMITER}| (?:against|versus|vs|compared (?:with|to)) "
    )

    def extract_numbers(is_regional: bool) -> Column:
        matching_segments = F.filter(
            segments, lambda segment: segment.rlike(_REGION_MENTION) == is_regional
        )
        numbers = find_all(F.array_join(matching_segments, " "), _STANDALONE_NUMBER)
        return F.transform(
            numbers, lambda number: F.replace(number, F.lit(",")).cast("double")
        )

    # A colon indicates a single arm's value, which implies nothing about the site as a whole.
    implied_claim_sql = """CASE WHEN size(own) != 1 OR size(regional) != 1 OR statement LIKE '%: %' THEN NULL
                      WHEN get(own, 0) > get(regional, 0) THEN 'above_region'
                      WHEN get(own, 0) < get(regional, 0) THEN 'below_region' END"""
    clauses = F.split(
        F.regexp_replace(statement, _SHARED_PREDICATE, "$1 $3; $2 $3"),
        _CLAUSE_DELIMITER,
    )
    has_comparative = statement.rlike(
        rf"(?i)\b(?:{_HIGHER}|{_LOWER}|{_OUTPERFORMS}|{_UNDERPERFORMS}|{_SIMILAR})\b"
    )
    explicit_claim = first_match(
        "clause", {name: rule.wording for name, rule in CLAIM_RULES.items()}
    )
    return (
        statements.filter(~statement.rlike(_HEDGE_OR_QUESTION))
        .select(
            "*",
            F.inline(
                F.array(
                    record(own=extract_numbers(False), regional=extract_numbers(True))
                )
            ),
        )
        .withColumn("implied", F.when(~has_comparative, F.expr(implied_claim_sql)))
        .withColumn("clauses", F.nvl2("implied", F.array(statement), clauses))
        .select(
            "*",
            F.posexplode(F.transform("clauses", _normalize_text)).alias(
                "clause_no", "clause"
            ),
        )
        .withColumn("claim", select_non_null(F.coalesce("implied", explicit_claim)))
        .withColumn("clause_no", F.col("clause_no") + 1)
        .withColumn("is_negated", F.col("clause").rlike(_NEGATION))
        .drop("own", "regional", "implied", "clauses")
    )


def _with_topic_facts(claims: DataFrame) -> DataFrame:
    """Add ``facts``: the trial's ``evidence`` entry for the claim's topic, or null if none matches."""

    def find_evidence(text: Column) -> Column:
        """Return the evidence with the longest label in the text; ties prefer the claim's page."""

        def select_best_match(padded_text: Column) -> Column:
            matches = F.filter(
                "evidence",
                lambda entry: F.contains(padded_text, _pad_with_spaces(entry["label"])),
            )
            candidates = F.transform(
                matches,
                lambda entry: record(
                    size=F.length(entry["label"]),
                    is_own=entry["page"] == F.col("page"),
                    facts=entry,
                ),
            )
            return F.array_max(candidates)["facts"]

        return evaluate_once(_pad_with_spaces(text), select_best_match)

    claim_pattern = "|".join(
        [_NEGATION, *(rule.wording for rule in CLAIM_RULES.values())]
    )
    remaining_words = find_all(
        F.regexp_replace("clause", rf"\b(?:{claim_pattern})\b", " "),
        r"\p{L}[\p{L}\p{N}]*",
    )
    ignored_words = F.concat(F.lit(_STOP_WORDS), "product_words")
    main_topics = {str(page): topic for page, topic in _MAIN_TOPIC_BY_PAGE.items()}
    fallback_facts = F.coalesce(
        F.when(
            ~F.arrays_overlap(remaining_words, "product_words"),
            find_evidence(_normalize_text(F.col("statement"))),
        ),
        find_evidence(translate(F.col("page").cast("string"), main_topics)),
    )
    has_no_subject = F.size(F.array_except(remaining_words, ignored_words)) == 0
    facts = F.coalesce(
        find_evidence(F.col("clause")), F.when(has_no_subject, fallback_facts)
    )
    return claims.withColumn("facts", F.explode(F.array(facts)))


def _with_verdict(claims: DataFrame) -> DataFrame:
    """Add ``observed_pct`` and ``verdict``, and rename negated claims to their opposites.

    A claim about the control applies to the products it mentions, or to all if it mentions none.
    """

    def build_claim_case(branch_sql: Callable[[str, ClaimRule], str]) -> Column:
        cases = (
            f"WHEN '{name}' THEN {branch_sql(name, rule)}"
            for name, rule in CLAIM_RULES.items()
        )
        return F.expr(f"CASE claim {' '.join(cases)} END")

    def find_product_margins(text: Column) -> Column:
        matches = F.filter(
            "facts.margins",
            lambda margin: F.contains(text, _pad_with_spaces(margin["product"])),
        )
        return F.nullif(matches["pct"], F.array())

    margins = F.coalesce(
        find_product_margins(_pad_with_spaces(F.col("clause"))), "facts.margins.pct"
    )
    margin_sum = F.aggregate("margins", F.lit(0.0), lambda acc, margin: acc + margin)
    is_supported = build_claim_case(
        lambda _, rule: f"observed_pct {rule.holds_if}"
    ) != F.col("is_negated")
    verdict = (
        F.when(is_supported, "supported")
        .when(~is_supported, "contradicted")
        .otherwise("unverifiable")
    )
    negated_claim = build_claim_case(
        lambda name, rule: repr(rule.opposite or f"not_{name}")
    )
    return (
        claims.withColumn("margins", margins)
        # Invert the sign for moisture because drier grain is better.
        .withColumn("direction", F.expr("if(facts.label = 'moisture', -1, 1)"))
        .withColumn("margin_pct", F.try_divide(margin_sum, F.size("margins")))
        .withColumn(
            "worst_gain_pct",
            F.expr("array_min(transform(margins, m -> m * direction))"),
        )
        .withColumn("observed_pct", build_claim_case(lambda _, rule: rule.figure))
        .withColumn("verdict", verdict)
        .withColumn(
            "claim",
            F.when(F.col("is_negated"), negated_claim).otherwise(F.col("claim")),
        )
    )


def _evidence(
    page_records: DataFrame,
    trials: DataFrame,
    benchmark_files: DataFrame,
    regimes: Regimes,
) -> DataFrame:
    """Collect each trial's per-metric spread and region, target and control gaps, in percent."""
    metric = F.col("metric")
    # Vigor is recorded as percent above the full-rate control, so offset it to put that control at 100.
    offset = F.when(metric == "Percent_Diff", 100).otherwise(0)
    control = control_value("level").over(
        Window.partitionBy(*TRIAL_PAGE_KEYS, "metric", "regime")
    )
    margin = record(
        product=_normalize_text(F.col("product")),
        pct=percent_difference("level", "control"),
    )
    site_stats = (
        extract_page_facts(page_records, regimes)
        .groupBy(*ARM_KEYS, "page", "replicate_no", "metric")
        .agg((F.avg("value") + offset).alias("level"))
        .filter("level IS NOT NULL")
        .withColumn("control", control)
        .groupBy(*TRIAL_PAGE_KEYS, "metric")
        .agg(
            F.avg("level").alias("level"),
            F.when(
                F.count("*") > 1,
                difference_with_tolerance(F.max("level"), F.min("level")),
            ).alias("spread"),
            F.collect_list(
                F.when(~is_control() & (F.col("control") > 0), margin)
            ).alias("margins"),
        )
    )
    metric_key = F.regexp_replace(metric, f"^{REGIONAL_PREFIX}", "")
    benchmarks = extract_regional_values(parse_files(benchmark_files)).withColumn(
        "metric",
        F.coalesce(
            translate(metric_key, {**_BENCHMARK_METRICS, **NITROGEN_MEANS}), metric_key
        ),
    )

    # The nitrogen reduction is stored as a negative percentage, but text refers to its magnitude.
    metric_topic = record(label=_normalize_text(metric), sign=F.lit(1))
    reduction_topic = record(label=F.lit(_NITROGEN_REDUCTION_TOPIC), sign=F.lit(-1))
    topics = F.array_compact(
        F.array(metric_topic, F.when(metric == CUT_PERCENT_FIELD, reduction_topic))
    )
    regional_level = F.col("regional_value") + offset
    facts = record(
        label="label",
        page="page",
        margins="margins",
        region_pct=F.col("sign")
        * percent_of(
            difference_with_tolerance("level", regional_level), F.abs(regional_level)
        ),
        target_pct=percent_difference(
            "level", F.when(metric == "stand", finite_or_null("target_stand"))
        ),
        spread_pct=percent_of("spread", F.abs("level")),
    )
    product_names = F.array_join(F.flatten(F.collect_set("margins.product")), " ")
    return (
        site_stats.join(trials, "trial_id", "left")
        .join(broadcast_if_small(benchmarks), [*COHORT_PAGE_KEYS, "metric"], "left")
        .select("*", F.inline(topics))
        .filter("label != ''")
        .groupBy("trial_id")
        .agg(
            F.collect_list(facts).alias("evidence"),
            F.split(product_names, " ").alias("product_words"),
        )
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))
