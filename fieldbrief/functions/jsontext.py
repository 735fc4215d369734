"""Strict (RFC 8259) parsing and format-preserving editing of JSON strings.

Spark's parsers stop after the first value and so accept ``{"a": 1} junk``. The parsers here read
``[<text>, <end marker>]`` instead, and require the marker to be the second element.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, as_column, evaluate_once
from fieldbrief.functions.numeric import TOLERANCE, parse_number
from fieldbrief.functions.text import find_all

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "fieldbrief_end_of_text"

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FLOAT_PATTERN = r"-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?"
_FLAT_MEMBER_PATTERN = rf'\G\s*+[{{,]\s*+({_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|[^\s,{{}}\[\]"]++))'

# The fast path matches only flat objects whose size and values are well within Spark's parser limits.
_MAX_FAST_PATH_BYTES = 40_000
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_UNESCAPED_CHARS_PATTERN = r"(?>[^\x00-\x1f\x22\\]*)"
_STRICT_STRING_PATTERN = rf'"{_UNESCAPED_CHARS_PATTERN}(?:\\(?:["\\/bfnrt]|u(?![dD])[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS_PATTERN})*+"'
_NUMBER_PATTERN = (
    r"-?+(?:0|[1-9][0-9]{0,99}+)(?:\.[0-9]{1,99}+)?+(?:[eE][-+]?+[0-9]{1,2}+)?+"
)
_KEY_VALUE_PATTERN = rf"{_WHITESPACE_PATTERN}{_STRICT_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRICT_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null){_WHITESPACE_PATTERN}"
_FLAT_OBJECT_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_KEY_VALUE_PATTERN}(?:,{_KEY_VALUE_PATTERN})*+\}}{_WHITESPACE_PATTERN}\z"


def _with_end_marker(text: ColumnOrName) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":1}}]'))


def parse_json_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a ``map<string,string>``, returning null for any other input."""
    parsed = F.from_json(
        _with_end_marker(text), "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        parsed, lambda items: F.when(F.get(items, 1)[_END_MARKER].isNotNull(), items[0])
    )


def is_flat_json_object(text: ColumnOrName) -> Column:
    """Check for a valid flat JSON object with a regex, as a fast path for the common case.

    False is inconclusive; fall back to :func:`parse_json_map` in that case.
    """
    return (F.octet_length(text) <= _MAX_FAST_PATH_BYTES) & as_column(text).rlike(
        _FLAT_OBJECT_PATTERN
    )


def deduplicate_keys(json_map: ColumnOrName) -> Column:
    """Keep the last value of each duplicate key, as users expect for hand-edited files."""

    def keep_first_per_key(entries: Column) -> Column:
        keys = entries["key"]
        return F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )

    return F.map_from_entries(
        evaluate_once(F.reverse(F.map_entries(json_map)), keep_first_per_key)
    )


def get_json_number(json_map: ColumnOrName, key: Column | str) -> Column:
    """Return the number stored under ``key``, whether as a JSON number or a numeric string."""
    return parse_number(F.try_element_at(json_map, F.lit(key)))


def parse_json_variant(text: ColumnOrName) -> Column:
    """Parse a possibly nested JSON object into a variant, returning null for any other input."""

    def unwrap_object(items: Column) -> Column:
        has_end_marker = F.try_variant_get(
            items, f"$[1].{_END_MARKER}", "int"
        ).isNotNull()
        return F.when(has_end_marker, F.try_variant_get(items, "$[0]", "variant"))

    starts_with_brace = as_column(text).rlike(r"^\s*\{")
    return F.when(
        starts_with_brace,
        evaluate_once(F.try_parse_json(_with_end_marker(text)), unwrap_object),
    )


def get_variant_string(variant: Column, path: str) -> Column:
    """Return the string at ``path`` in a variant, or null if it is missing or not a string."""
    return evaluate_once(
        F.try_variant_get(variant, path, "variant"),
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct to JSON, including its null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def drop_json_keys(
    text: ColumnOrName, keys: ColumnOrName, keys_to_drop: ColumnOrName
) -> Column:
    """Remove ``keys_to_drop`` from a valid JSON object. ``keys`` must list all its keys in order.

    Members of a flat object are copied verbatim, so a measurement like ``4.40`` keeps its
    precision. Only nested objects are parsed and reserialized.
    """

    def should_keep(key: Column) -> Column:
        return ~F.array_contains(keys_to_drop, key).eqNullSafe(True)

    def rebuild_object(key_names: Column, members: Column) -> Column:
        retained_members = F.filter(
            members, lambda _, i: should_keep(F.get(key_names, i))
        )
        filtered_map = F.map_filter(
            F.from_json(text, "map<string,variant>"), lambda key, _: should_keep(key)
        )
        flat_json = F.concat(
            F.lit("{"), F.array_join(retained_members, ", "), F.lit("}")
        )
        return F.when(F.size(members) == F.size(key_names), flat_json).otherwise(
            F.to_json(filtered_map)
        )

    def drop_if_present(key_names: Column) -> Column:
        rebuilt_json = evaluate_once(
            find_all(text, _FLAT_MEMBER_PATTERN, 1),
            lambda members: rebuild_object(key_names, members),
        )
        return F.when(
            F.arrays_overlap(key_names, keys_to_drop), rebuilt_json
        ).otherwise(as_column(text))

    # A downstream filter inlines ``keys``, so evaluate it once to avoid reparsing for every member.
    return evaluate_once(keys, drop_if_present)


def json_approx_equal(left: Column, right: Column) -> Column:
    """Return whether two Spark-serialized JSON strings are equal up to floating-point error."""

    def is_close(a: Column, b: Column) -> Column:
        return F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.lit(1.0))

    masked_json = [
        F.regexp_replace(text, _FLOAT_PATTERN, "0.0") for text in (left, right)
    ]
    float_arrays = (
        find_all(text, _FLOAT_PATTERN).cast("array<double>") for text in (left, right)
    )
    all_close = F.forall(F.zip_with(*float_arrays, is_close), lambda x: x)
    return (
        (left == right) | ((masked_json[0] == masked_json[1]) & all_close)
    ).eqNullSafe(True)


class _RawNumber(str):
    """A JSON number kept as its original text to avoid float rounding or overflow."""


def load_object(text: str | None) -> dict | None:
    """Parse a strict JSON object for :func:`serialize_json`; duplicate keys keep the last value."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        parsed = json.loads(
            text,
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


def serialize_json(value: object, sort_keys: bool = False) -> str:
    """Serialize to single-line JSON, preserving number formatting and non-ASCII characters."""
    if isinstance(value, _RawNumber):
        return str(value)
    if isinstance(value, list):
        return "[" + ", ".join(serialize_json(item, sort_keys) for item in value) + "]"
    if isinstance(value, dict):
        keys = sorted(value) if sort_keys else value
        members = (
            f"{serialize_json(key)}: {serialize_json(value[key], sort_keys)}"
            for key in keys
        )
        return "{" + ", ".join(members) + "}"
    return (
        json.dumps(value, ensure_ascii=False).encode(errors="backslashreplace").decode()
    )


def normalize_json_object(text: ColumnOrName, sort_keys: bool = False) -> Column:
    """Rewrite a hand-edited JSON object on one line with unique keys; null for any other input."""

    @F.arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        objects = map(load_object, texts.to_pylist())
        lines = [
            None if obj is None else serialize_json(obj, sort_keys) for obj in objects
        ]
        return pa.array(lines, pa.string())

    return normalize_batch(text)
