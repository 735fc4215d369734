"""Keyed pseudonymization of names and identifiers using Spark expressions.

An entity is a ``kind`` and a canonical ``value``. Its candidate surrogates depend only on the
entity, the key and the attempt number, and preserve the value's script, gender and format.
"""

import hashlib
import hmac
import itertools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbrief.llm.personal_data import NAME_IN_EMAIL, SCRIPTS, Script
from fieldbrief.sources.store import materialized

# A format is considered exhausted for an entity if this many candidates are all taken.
MAX_PROBES_PER_FORMAT = 1_024
NAME_KINDS = ("female", "male", "given", "surname")

_PROBE_GROWTH_FACTOR = 8
_WIDEST_IPV4 = "100.100.100.100"
_HEX_LETTERS = "abcdef"
# Reserved example domains, so that no surrogate address belongs to a real recipient.
_RESERVED_DOMAINS = ["example.com", "example.net", "example.org"]


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``(kind, value)`` a unique surrogate, as ``(kind, value, surrogate)``.

    A candidate is rejected if it collides with a real value or another entity's surrogate, and the
    entity retries with a growing number of candidates. Only common given names may map to real
    values, since they are permuted among themselves. When a format is exhausted, the entity falls
    back to a wider one of the same kind, such as an IP address with more digits. An email local
    part made of a known given name and surname reuses their surrogates.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    entities = materialized(entities.select("kind", "value"))
    is_name = F.col("kind").isin(*NAME_KINDS)
    names = _assign_unique_candidates(
        entities.filter(is_name).withColumn("mailbox", F.lit("")), secret
    )
    return names.union(
        _assign_unique_candidates(
            _with_email_local_parts(entities.filter(~is_name), names), secret
        )
    )


def _with_email_local_parts(entities: DataFrame, names: DataFrame) -> DataFrame:
    given_names, surnames = (
        names.filter((F.col("kind") == "surname") == is_surname)
        .groupBy(F.col("value").alias(part))
        .agg(F.min_by("surrogate", "kind").alias(f"new_{part}"))
        for part, is_surname in (("given", False), ("family", True))
    )
    first, separator, last = (
        F.regexp_extract("value", f"^{NAME_IN_EMAIL}", group) for group in (1, 2, 3)
    )
    named_emails = entities.filter(first != "").withColumns(
        {"given": first, "family": last}
    )
    local_part = F.concat("new_given", separator, "new_family").alias("mailbox")
    local_parts = (
        named_emails.join(given_names, "given")
        .join(surnames, "family")
        .select("kind", "value", local_part)
    )
    return materialized(entities.join(local_parts, ["kind", "value"], "left"))


def _assign_unique_candidates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each pending entity its first available candidate, retrying until none are left."""
    entity_cols = ["kind", "value", "mailbox", "layout"]
    pending = entities.withColumn("layout", F.col("value"))
    assigned = entities.limit(0).selectExpr("kind", "value", "value AS surrogate")
    for attempt in itertools.count():
        if pending.isEmpty():
            return assigned
        n_probes = min(_PROBE_GROWTH_FACTOR**attempt, MAX_PROBES_PER_FORMAT)
        swapped_name = (
            _substitute_given_name(secret)
            if attempt == 0
            else F.lit(None).cast("string")
        )
        candidates = (
            pending.withColumn(
                "probe", F.explode(F.sequence(F.lit(1), F.lit(n_probes)))
            )
            .withColumn("seed", _derive_seed(secret, attempt))
            .withColumn(
                "surrogate", F.coalesce(swapped_name, _generate_candidate(attempt))
            )
            .select(
                *entity_cols,
                "probe",
                "surrogate",
                swapped_name.isNotNull().alias("is_swapped"),
            )
        )
        used_values = (
            entities.select("value").union(assigned.select("surrogate")).distinct()
        )
        is_available = F.col("is_swapped") | F.col("taken").isNull()
        first_available = (
            candidates.join(
                used_values.toDF("taken"), F.col("surrogate") == F.col("taken"), "left"
            )
            .groupBy(entity_cols)
            .agg(
                F.min_by("surrogate", F.when(is_available, F.col("probe"))).alias(
                    "surrogate"
                )
            )
        )
        collision_window = Window.partitionBy(
            F.coalesce("surrogate", "value"), F.isnull("surrogate")
        )
        is_first = F.row_number().over(collision_window.orderBy("kind", "value")) == 1
        resolved = materialized(
            first_available.withColumn("won", F.isnotnull("surrogate") & is_first)
        )
        assigned = assigned.union(resolved.filter("won").select(assigned.columns))
        is_exhausted = F.isnull("surrogate") & F.lit(n_probes == MAX_PROBES_PER_FORMAT)
        layout = F.when(is_exhausted, _widen_format()).otherwise(F.col("layout"))
        pending = (
            resolved.filter(~F.col("won"))
            .withColumn("layout", layout)
            .select(entity_cols)
        )


def _widen_format() -> Column:
    """Return a longer layout of the same kind. The widest IPv4 layout falls back to IPv6."""
    kind, layout = F.col("kind"), F.col("layout")
    return (
        F.when(layout == _WIDEST_IPV4, "2001:db8::1111:1111")
        .when((kind == "ipv4") & layout.contains("."), _WIDEST_IPV4)
        .when(
            layout.contains("::") & kind.startswith("ip"),
            F.concat(layout, F.lit(":1111")),
        )
        .when(kind == "email", F.replace(layout, F.lit("@"), F.lit("@aaaa")))
        .otherwise(F.concat(layout, F.lit("00")))
    )


def _derive_seed(secret: str, attempt: int) -> Column:
    return F.sha2(
        F.concat_ws("\n", F.lit(secret), F.lit(attempt), "probe", "kind", "value"), 256
    )


def _substitute_given_name(secret: str) -> Column:
    """Map a common given name to the next in a keyed cycle of the same script and gender."""

    def keyed_hash(name: str) -> bytes:
        return hmac.digest(secret.encode(), name.encode(), "sha256")

    successors = []
    for script in SCRIPTS:
        for gender, names in (
            ("female", script.female_names),
            ("male", script.male_names),
        ):
            cycle = sorted(names, key=keyed_hash)
            for name, successor in zip(cycle, [*cycle[1:], cycle[0]]):
                successors.append(f"{gender} {name}:{successor}".lower())
    return F.str_to_map(F.lit(",".join(successors)))[F.concat_ws(" ", "kind", "value")]


def _generate_candidate(attempt: int) -> Column:
    kind = F.col("kind")
    value = F.col("layout")
    seed = F.col("seed")
    randomized = _randomize_characters(value, seed)
    return (
        F.when(kind.isin(*NAME_KINDS), _generate_name(kind, value, seed, attempt))
        .when(kind == "email", _generate_email(value, seed))
        .when((kind == "ipv4") & value.contains("."), _generate_ipv4(value, seed))
        .when(kind == "card", _generate_card_number(value, randomized))
        .when(kind == "iban", _generate_iban(value, randomized))
        .when(
            kind.isin("phone", "ssn"), _generate_phone_number(value, randomized, seed)
        )
        .otherwise(randomized)
    )


def _generate_name(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    """Generate a name of alternating consonants and vowels with a gender-specific suffix.

    Later attempts produce longer names.
    """

    def build_name(script: Script) -> Column:
        alphabets = [
            script.consonants,
            *[script.vowels, script.consonants] * (2 + attempt // 2),
        ]
        letters = (
            _pick_character(alphabet, seed, F.lit(i))
            for i, alphabet in enumerate(alphabets)
        )
        suffix = F.when(kind == "female", script.female_ending)
        return F.concat_ws(
            "", *letters, suffix.when(kind == "male", script.male_ending)
        )

    return _dispatch_by_script(value, build_name)


def _generate_email(value: Column, seed: Column) -> Column:
    """Generate a pronounceable address at a reserved domain, in the local part and host layout."""
    template = F.regexp_extract(value, r"^[^@]*@[^.]*", 0)

    def replace_character(character: Column, index: Column) -> Column:
        def pick_letter(script: Script) -> Column:
            alphabet = F.when(index % 2 == 0, script.consonants).otherwise(
                script.vowels
            )
            return _pick_character(alphabet, seed, index)

        return (
            F.when(
                character.rlike(r"\p{N}"), _pick_character(string.digits, seed, index)
            )
            .when(
                character.rlike(r"\p{L}"), _dispatch_by_script(character, pick_letter)
            )
            .otherwise(character)
        )

    domain = F.lit(_RESERVED_DOMAINS)[
        _draw(seed, F.lit(-1), F.lit(len(_RESERVED_DOMAINS)))
    ]
    random_email = F.concat_ws(
        ".",
        F.array_join(F.transform(F.split(template, ""), replace_character), ""),
        domain,
    )
    named_email = F.concat(
        "mailbox", F.lit("@"), F.substring_index(random_email, "@", -1)
    )
    return F.when(F.isnotnull("mailbox"), named_email).otherwise(random_email)


def _generate_ipv4(value: Column, seed: Column) -> Column:
    """Generate an IPv4 address that preserves the number of digits in each octet."""

    def generate_octet(original: Column, index: Column) -> Column:
        magnitude = F.length(original) - 1
        return F.lit([1, 10, 100])[magnitude] + _draw(
            seed, index, F.lit([9, 90, 155])[magnitude]
        )

    return F.array_join(
        F.transform(F.split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number(value: Column, randomized: Column) -> Column:
    """Generate a Luhn-valid card number, keeping the first digit, which identifies the network."""
    payload = F.concat(
        F.left(value, F.lit(1)), F.substring(randomized, 2, F.length(value) - 2)
    )
    return F.concat(payload, luhn_check_digit(payload))


def luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit to append to the digits in ``payload``."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(index_from_right % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.pmod(-total, F.lit(10)).cast("string")


def _generate_iban(value: Column, randomized: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(randomized, F.lit(5))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    characters = F.split(F.concat(account, country, F.lit("00")), "")
    check_digits = 98 - F.aggregate(characters, F.lit(0), update_remainder)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_phone_number(value: Column, randomized: Column, seed: Column) -> Column:
    """Generate digits that keep a leading zero and otherwise start with a digit from 2 to 8."""
    first_digit = F.when(value.startswith("0"), "0").otherwise(
        _pick_character("2345678", seed, F.lit(0))
    )
    return F.concat(first_digit, F.substr(randomized, F.lit(2)))


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Randomize digits and letters, preserving character class and case. Hex values stay hex."""
    letters = F.when(value.rlike("^[0-9a-fA-F:]+$"), _HEX_LETTERS).otherwise(
        string.ascii_lowercase
    )

    def randomize(alphabet: Column) -> Column:
        def replace_character(character: Column, index: Column) -> Column:
            return (
                F.when(
                    character.rlike(r"\p{N}"),
                    _pick_character(string.digits, seed, index),
                )
                .when(
                    character.rlike(r"\p{Lu}"),
                    F.upper(_pick_character(alphabet, seed, index)),
                )
                .when(character.rlike(r"\p{L}"), _pick_character(alphabet, seed, index))
                .otherwise(character)
            )

        return F.array_join(F.transform(F.split(value, ""), replace_character), "")

    # Bind the alphabet to a lambda variable so it is evaluated once per row, not per character.
    return F.transform(F.array(letters), randomize)[0]


def _dispatch_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    """Apply ``build_expr`` to the script of ``text``, defaulting to the first script."""
    result = build_expr(SCRIPTS[0])
    for script in SCRIPTS[1:]:
        result = F.when(text.rlike(script.letters), build_expr(script)).otherwise(
            result
        )
    return result


def _pick_character(alphabet: Column | str, seed: Column, index: Column) -> Column:
    alphabet = F.lit(alphabet)
    return F.substring(alphabet, _draw(seed, index, F.length(alphabet)) + 1, 1)


def _draw(seed: Column, index: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), n_choices).cast("int")
