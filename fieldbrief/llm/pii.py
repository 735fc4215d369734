"""Pseudonymize PII and secrets in text with realistic surrogates, using only native Spark functions.

Detects email addresses, phone, card, bank account and social security numbers, IP addresses, access
keys, passwords, and names in Latin, Cyrillic and Greek script. A name is detected from a title, an
introduction such as "my name is", a common given name, or a matching email address in the text.
Standalone parts of that name are also replaced in the same text, including uppercase and inflected
forms. Initials, particles such as "von", place names and version numbers are preserved.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbrief.llm import personal_data as patterns
from fieldbrief.llm.frames import with_row_id, pack_rows, expand_struct
from fieldbrief.llm.surrogates import NAME_KINDS, assign_surrogates, luhn_check_digit
from fieldbrief.sources.store import materialized

_ANY_PII_PATTERN = patterns.anchor_at_word_start(
    patterns.ANY_IDENTIFIER, patterns.PERSON
)
_PERSON_PATTERN = patterns.anchor_at_word_start(patterns.PERSON)
_IDENTIFIER_PATTERN = patterns.anchor_at_word_start(patterns.ANY_IDENTIFIER)
_IDENTIFIER_OR_WORD_PATTERN = patterns.anchor_at_word_start(
    patterns.ANY_IDENTIFIER, patterns.CAPITALIZED_WORD, patterns.UPPERCASE_WORD
)
_NAME_IN_EMAIL_PATTERN = patterns.anchor_at_word_start(patterns.NAME_IN_EMAIL)
_WORD_PAIR_PATTERN = patterns.anchor_at_word_start(
    r"(?=(\p{Lu}\p{Ll}{1,40}+ \p{Lu}\p{Ll}{1,40}+))"
)
_LEADING_TITLES_PATTERN = f"^(?:{patterns.TITLE})+"
_CONTEXT_CHARS = 30

# Entity kinds whose separators are ignored when comparing values.
_KINDS_WITH_SEPARATORS = ("phone", "card", "ssn", "iban")
_SEPARATOR_PATTERN = "[^0-9A-Z]"


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text", report_col: str | None = None
) -> DataFrame:
    """Replace every entity detected in ``text_col`` with a surrogate derived from ``key``.

    An entity maps to the same surrogate across all rows, regardless of spacing or capitalization.
    Distinct entities get distinct surrogates, and no surrogate identifier collides with a real one.
    Keep the key secret: anyone who has it can verify guesses of the original values.

    Null texts and texts without entities pass through unchanged and are not shuffled. No id column
    is required, duplicate rows and other columns are preserved, and empty input gives empty output.
    Texts may have any length. If ``report_col`` is set, that column is added or overwritten with
    the kind of each replacement, in order of appearance.
    """
    may_contain_pii = F.coalesce(
        F.col("text").rlike(_ANY_PII_PATTERN), F.lit(False)
    ).alias("affected")
    flagged_df = materialized(
        pack_rows(docs, text_col).select("row", may_contain_pii), ["affected"]
    )
    split_df = with_row_id(
        _split_at_candidates(flagged_df.filter("affected").select("row.*"), text_col)
    )
    mentions = materialized(_detect_mentions(split_df))
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)

    edit = F.struct("place", _format_surrogate().alias("written"), "kind")
    edits = mentions.join(surrogates, ["kind", "value"]).groupBy("number")
    edits = edits.agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    edited_df = split_df.join(edits, "number", "left")
    edited_df = edited_df.withColumn("edits", F.coalesce("edits", F.array()))

    columns = {name: F.col("row")[name] for name in docs.columns} | {
        text_col: _reassemble_text()
    }
    unchanged_df = flagged_df.filter("NOT affected").select("row.*")
    if report_col:
        columns[report_col] = F.col("edits.kind")
        unchanged_df = unchanged_df.withColumn(
            report_col, F.array().cast("array<string>")
        )
    edited_df = edited_df.select(
        *(value.alias(name) for name, value in columns.items())
    )
    return unchanged_df.unionByName(edited_df)


def _split_at_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """Split each text into replacement ``candidates`` and the ``gaps`` around them."""
    rows = pack_rows(docs, text_col).withColumn("persons", _extract_person_names())

    def split_on(pattern: str) -> Column:
        candidates = F.regexp_extract_all("text", F.lit(pattern), 0)
        return F.struct(
            candidates.alias("candidates"), F.split("text", pattern).alias("gaps")
        )

    split_expr = F.when(F.size("persons") > 0, split_on(_IDENTIFIER_OR_WORD_PATTERN))
    rows = expand_struct(
        rows, split_expr.otherwise(split_on(_IDENTIFIER_PATTERN))
    ).drop("text")
    return rows.withColumn("row", F.col("row").withField(text_col, F.lit("")))


def _extract_person_names() -> Column:
    """Extract the distinct full names from the ``text`` column."""

    def email_to_name(email: Column) -> Column:
        return F.initcap(F.regexp_replace(email, patterns.NAME_IN_EMAIL, "$1 $3"))

    def is_person_name(name: Column) -> Column:
        has_non_person_word = F.arrays_overlap(
            F.split(name, " "), F.lit(patterns.NON_PERSON_WORDS)
        )
        return name.rlike(_LEADING_TITLES_PATTERN) | ~has_non_person_word

    email_names = F.transform(
        F.regexp_extract_all("text", F.lit(_NAME_IN_EMAIL_PATTERN), 0), email_to_name
    )
    confirmed_names = F.array_intersect(
        email_names, F.regexp_extract_all("text", F.lit(_WORD_PAIR_PATTERN), 1)
    )
    email_matches = F.when(F.col("text").contains("@"), confirmed_names).otherwise(
        F.array()
    )
    pattern_matches = F.regexp_extract_all("text", F.lit(_PERSON_PATTERN), 0)
    return F.filter(F.array_union(pattern_matches, email_matches), is_person_name)


def _detect_mentions(split_df: DataFrame) -> DataFrame:
    """Return the candidates that are entities, with ``kind``, canonical ``value`` and formatting.

    Each mention is split into a preserved prefix (``lead``), the surface form of its value
    (``shown``) and a suffix (``ending``).
    """
    mention = F.col("mention")
    kind = F.col("kind")
    surface_form = F.col("shown")
    context = F.right(F.col("gaps")[F.col("place")], F.lit(_CONTEXT_CHARS)).alias(
        "context"
    )
    exact_matches = F.filter("forms", lambda form: form["name"] == F.lower(mention))
    classified_df = (
        split_df.select(
            "number", "gaps", F.posexplode("candidates").alias("place", "mention")
        )
        .select(
            "number",
            "place",
            "mention",
            context,
            _strip_case_suffix(mention).alias("stem"),
        )
        .withColumn("identifier", _classify_identifier(mention))
        .join(_extract_name_parts(split_df), ["number", "stem"], "left")
        .withColumn("form", F.coalesce(F.get(exact_matches, 0), F.get("forms", 0)))
        .withColumn("kind", F.coalesce("identifier.kind", "form.kind"))
        .withColumn("name", F.col("form.name"))
        .withColumn("lead", F.coalesce("identifier.lead", F.lit("")))
        .filter(kind.isNotNull() & _is_plausible_identifier())
    )
    surname_suffix, case_suffix = (
        F.regexp_extract(mention, f"(?iu){suffix_pattern}", 0)
        for suffix_pattern in (patterns.SURNAME_SUFFIX, patterns.CASE_SUFFIX)
    )
    suffix = F.when(kind == "surname", surname_suffix).when(
        F.lower(mention) != F.col("name"), case_suffix
    )
    surface_length = F.length(mention) - F.length("lead") - F.length("ending")
    value = (
        F.when(kind == "secret", surface_form)
        .when(
            kind.isin(*_KINDS_WITH_SEPARATORS),
            F.regexp_replace(surface_form, _SEPARATOR_PATTERN, ""),
        )
        .when(kind.isin(*NAME_KINDS) & (kind != "surname"), F.col("name"))
        .otherwise(F.lower(surface_form))
    )
    return (
        classified_df.withColumn("ending", F.coalesce(suffix, F.lit("")))
        .withColumn("shown", F.substring(mention, F.length("lead") + 1, surface_length))
        .select(
            "number", "place", "kind", value.alias("value"), "lead", "shown", "ending"
        )
    )


def _is_plausible_identifier() -> Column:
    """Return a predicate that filters out false positives.

    Card numbers need a valid Luhn check digit or card-related context. IPv4 matches are rejected
    when the context indicates numbering, such as a version number.
    """
    kind = F.col("kind")
    mention = F.col("mention")
    context = F.col("context")
    payload_digits = F.regexp_replace(mention, r"\D|\d$", "")
    is_card = mention.endswith(luhn_check_digit(payload_digits)) | context.rlike(
        patterns.CARD_CONTEXT
    )
    return (
        F.when(kind == "card", is_card)
        .when(kind == "ipv4", ~context.rlike(patterns.NUMBERING_CONTEXT))
        .otherwise(True)
    )


def _strip_case_suffix(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), patterns.CASE_SUFFIX, "")


def _classify_identifier(mention: Column) -> Column:
    """Return ``kind`` and ``lead`` for the first identifier pattern matching the whole mention."""

    def prepend_branch(fallback: Column, pattern: patterns.IdentifierPattern) -> Column:
        anchored_regex = f"^({pattern.lead}){pattern.value}$"
        prefix = F.regexp_extract(mention, anchored_regex, 1)
        identifier = F.struct(F.lit(pattern.kind).alias("kind"), prefix.alias("lead"))
        return F.when(mention.rlike(anchored_regex), identifier).otherwise(fallback)

    return reduce(prepend_branch, reversed(patterns.IDENTIFIER_PATTERNS), F.lit(None))


def _extract_name_parts(split_df: DataFrame) -> DataFrame:
    """Group the words of each text's full names by ``stem``, collecting their ``forms`` and kinds.

    The last word is the surname, unless the name is a single word without a title. A given name's
    gender is looked up in the name lists, falling back to that of the first name, then the title.
    """
    person = F.col("person")
    word = F.col("mention")
    word_count = F.size("words")
    name_without_titles = F.regexp_replace(person, _LEADING_TITLES_PATTERN, "")
    words = split_df.select("number", F.explode("persons").alias("person")).withColumn(
        "words",
        F.regexp_extract_all(name_without_titles, F.lit(patterns.CAPITALIZED_WORD), 0),
    )
    words = words.select("*", F.posexplode("words").alias("place", "mention"))
    is_surname = (F.col("place") == word_count - 1) & (
        (word_count > 1) | person.rlike(_LEADING_TITLES_PATTERN)
    )
    kind = F.coalesce(
        F.when(is_surname, "surname"),
        _infer_gender(word),
        _infer_gender(F.col("words")[0]),
        _infer_gender(F.regexp_extract(person, r"^\p{L}+", 0)),
        F.lit("given"),
    )
    names = words.groupBy("number", F.lower(word).alias("name")).agg(
        F.min(kind).alias("kind")
    )
    forms = F.sort_array(F.collect_list(F.struct("name", "kind"))).alias("forms")
    return names.groupBy("number", _strip_case_suffix(F.col("name")).alias("stem")).agg(
        forms
    )


def _infer_gender(word: Column) -> Column:
    """Return the gender implied by a common given name or title, or null if unknown."""
    female_names = [name for script in patterns.SCRIPTS for name in script.female_names]
    male_names = [name for script in patterns.SCRIPTS for name in script.male_names]
    gender = F.when(word.isin(female_names + patterns.TITLES["female"]), "female")
    return gender.when(word.isin(male_names + patterns.TITLES["male"]), "male")


def _format_surrogate() -> Column:
    """Format the surrogate with the mention's prefix, suffix, capitalization and separators."""
    kind = F.col("kind")
    surface_form = F.col("shown")
    surrogate = F.col("surrogate")
    separators = F.split(surface_form, "[0-9A-Z]")
    interleaved = F.zip_with(
        separators, F.split(surrogate, ""), lambda sep, char: F.concat_ws("", sep, char)
    )
    is_inflected = (kind != "surname") & (F.col("ending") != "")
    stem = F.when(is_inflected, _strip_case_suffix(surrogate)).otherwise(surrogate)
    formatted = (
        F.when(kind == "secret", surrogate)
        .when(kind.isin(*_KINDS_WITH_SEPARATORS), F.array_join(interleaved, ""))
        .when(surface_form == F.upper(surface_form), F.upper(stem))
        .when(kind.isin(*NAME_KINDS), F.initcap(stem))
        .otherwise(surrogate)
    )
    return F.concat("lead", formatted, "ending")


def _reassemble_text() -> Column:
    """Rebuild the text by interleaving gaps and candidates, applying edits by position."""
    candidates = F.col("candidates")
    edits = F.col("edits")
    positions = F.transform(candidates, lambda _, pos: pos)
    unedited = F.transform(
        F.array_except(positions, edits["place"]),
        lambda pos: F.struct(
            pos.alias("place"),
            candidates[pos].alias("written"),
            F.lit("").alias("kind"),
        ),
    )
    tokens = F.sort_array(F.concat(edits, unedited))["written"]
    return F.array_join(
        F.zip_with("gaps", tokens, lambda gap, token: F.concat_ws("", gap, token)), ""
    )
