"""Tests for column expression helpers."""

import datetime
import json
import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldbrief.functions import dates, jsontext, numeric, prose, text
from fieldbrief.functions.student import critical_t
from tests.awkward import BROKEN_JSON
from tests.compare import utc_datetime

SCALARS = (
    st.none() | st.booleans() | st.integers() | st.text('ab "\\{}[],:é\n😀', max_size=5)
)
FLAT_OBJECTS = st.dictionaries(st.text('ab "\\{,:é', max_size=3), SCALARS, max_size=4)
HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def evaluate(expression: Column, values: list, data_type: str = "string") -> list:
    """Evaluate the expression against a column ``x`` and return one result per value."""
    df = SparkSession.active().createDataFrame(
        [(value,) for value in values], f"x {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(expression: Column, expected: dict) -> None:
    assert dict(zip(expected, evaluate(expression, list(expected)))) == expected


@st.composite
def damaged_json(draw) -> str:
    """Generate a JSON object string with a random substring deleted, inserted or replaced."""
    valid_json = json.dumps(draw(FLAT_OBJECTS))
    start = draw(st.integers(0, len(valid_json)))
    end = draw(st.integers(start, len(valid_json)))
    return (
        valid_json[:start]
        + draw(st.text("{}[],:\"' \t0a", max_size=2))
        + valid_json[end:]
    )


def test_whitespace_matches_unicode_white_space_property():
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITESPACE_CHARS) == spaces - set("\x1c\x1d\x1e\x1f")
    padded = f"{text.WHITESPACE_CHARS}a b{text.WHITESPACE_CHARS}"
    assert_maps(text.strip("x"), {padded: "a b", "\x1fa": "\x1fa", "": "", None: None})
    assert_maps(
        text.is_blank("x"), {text.WHITESPACE_CHARS: True, "": True, " .": False}
    )


def test_parse_number_accepts_only_plain_finite_decimals():
    assert_maps(
        numeric.parse_number("x"),
        {" 4.40": 4.4, "-7\n": -7.0, "+2E2": 200.0, "007": 7.0},
    )
    invalid = [
        "31,200",
        "NaN",
        "Infinity",
        "12d",
        "1e999",
        ".5",
        "5.",
        "0x1",
        "1 2",
        "",
        None,
    ]
    assert set(evaluate(numeric.parse_number("x"), invalid)) == {None}


def test_rounding_error_is_treated_as_zero_in_differences_and_divisors():
    values = [0.1 + 0.2, 0.6]
    assert evaluate(numeric.difference_with_tolerance("x", 0.3), values, "double") == [
        0.0,
        pytest.approx(0.3),
    ]
    assert evaluate(
        numeric.percent_difference(F.lit(1.0), "x"), [0.0, 1e-17], "double"
    ) == [None, None]


def test_leader_breaks_near_ties_by_leading_struct_fields():
    groups = [
        [("b", 0.1 + 0.2), ("a", 0.3), ("A", 0.2), ("0", None)],
        [("a", None)],
        [],
    ]
    data_type = "array<struct<name: string, score: double>>"
    assert evaluate(numeric.leader("x", "score")["name"], groups, data_type) == [
        "a",
        None,
        None,
    ]


def test_extracted_numbers_are_normalized_to_shortest_form():
    long_number = "123456789012345678901234567890.1"
    input_text = f"4.40, -0.50, 07 and 31,200.0; 1,2345 or 100. 0.0 {long_number}"
    actual = evaluate(text.figures("x"), [input_text])
    assert actual == [
        ["4.4", "0.5", "7", "31200", "1234", "5", "100", "0", long_number]
    ]


def test_date_parsing_requires_exact_format_and_valid_date():
    april_9 = datetime.date(2024, 4, 9)
    numeric_cases = {
        "4/9/2024": april_9,
        "04/09/2024": april_9,
        "2/29/2023": None,
        "4/9/24": None,
    }
    assert_maps(
        dates.parse_numeric_date("x"),
        {**numeric_cases, "2024-04-09": None, "4/9/2024\n": None},
    )
    long_cases = {
        "April 9, 2024": april_9,
        "aPRIL 09, 2024": april_9,
        "April 31, 2024": None,
    }
    assert_maps(
        dates.parse_long_date("x"),
        {**long_cases, "Apr 9, 2024": None, "April 9,2024": None},
    )


def test_utc_date_ignores_the_session_time_zone():
    actual = evaluate(
        dates.to_utc_date("x"),
        [utc_datetime(2024, 11, 1, 0), utc_datetime(1969, 12, 31, 23)],
        "timestamp",
    )
    assert actual == [datetime.date(2024, 11, 1), datetime.date(1969, 12, 31)]


def test_malformed_json_is_rejected():
    malformed = [payload for payload in BROKEN_JSON if payload != "{}"] + [
        '{"a": 1}, {"b": 2}',
        None,
    ]
    assert not any(evaluate(jsontext.parse_json_map("x").isNotNull(), malformed))
    assert not any(evaluate(jsontext.parse_json_variant("x").isNotNull(), malformed))
    assert set(evaluate(jsontext.normalize_json_object("x"), malformed)) == {None}


@HYPOTHESIS_SETTINGS
@given(st.lists(damaged_json(), min_size=25, max_size=25))
def test_spark_and_python_accept_the_same_json_objects(payloads):
    expected = [jsontext.load_object(payload) is not None for payload in payloads]
    assert evaluate(jsontext.parse_json_map("x").isNotNull(), payloads) == expected


def test_duplicate_keys_keep_last_value():
    payload = '{"a": 1, "b": {"c": 1, "c": 2}, "a": null}'
    deduplicated = jsontext.deduplicate_keys(jsontext.parse_json_map("x"))
    assert evaluate(deduplicated["a"], [payload]) == [None]
    assert evaluate(jsontext.normalize_json_object("x"), [payload]) == [
        '{"a": null, "b": {"c": 2}}'
    ]


def test_normalization_preserves_number_literals_and_unescapes_valid_unicode():
    raw_json = '{\n  "a": [4.40, 1e400, -0, "4"],\n  "b": "\\u00b1\\ud83d"\n}'
    expected = '{"a": [4.40, 1e400, -0, "4"], "b": "±\\ud83d"}'
    assert evaluate(jsontext.normalize_json_object("x"), [raw_json]) == [expected]


def without(*keys_to_drop: str) -> Column:
    return jsontext.drop_json_keys(
        "x", F.map_keys(jsontext.parse_json_map("x")), F.lit([*keys_to_drop])
    )


def test_drop_json_keys_preserves_remaining_literals():
    flat = '{"a": 1, "n": 4.40, "big": 1e400, "t": "4", "none": null}'
    assert evaluate(without("a"), [flat]) == [
        '{"n": 4.40, "big": 1e400, "t": "4", "none": null}'
    ]
    (nested,) = evaluate(without("a"), ['{"b": {"a": [1, null]}, "a": 2}'])
    assert json.loads(nested) == {"b": {"a": [1, None]}}


@HYPOTHESIS_SETTINGS
@given(st.lists(FLAT_OBJECTS, min_size=25, max_size=25), st.sampled_from([None, 2]))
def test_drop_json_keys_matches_python_reference(objects, indent):
    actual = evaluate(
        without("a", "", '"'), [json.dumps(obj, indent=indent) for obj in objects]
    )
    expected = [
        {key: obj[key] for key in obj if key not in ("a", "", '"')} for obj in objects
    ]
    assert [json.loads(payload) for payload in actual] == expected


def test_summary_is_split_into_sections_and_statements_by_heading():
    summary = (
        "Intro.\n**1. Ground Truth:**\nGround truth is 4.2. Good!\n\n## SALES TAKEAWAY"
    )
    (sections,) = evaluate(prose.sections_of("x"), [summary])
    assert [tuple(section) for section in sections] == [
        ("other", "Intro."),
        ("ground_truth", "Ground truth is 4.2. Good!"),
        ("sales_takeaway", ""),
    ]
    statements = ["Intro.", "Ground truth is 4.2.", "Good!"]
    assert_maps(prose.statements_of("x"), {summary: statements, "": []})


@pytest.mark.parametrize("alpha", [0.1, 0.05, 0.01])
def test_critical_t_two_tailed_probability_equals_alpha(alpha):
    dofs = [1.0, 1.37, 2.0, 5.5, 30.0, 2_000.0]
    for dof, critical in zip(dofs, evaluate(critical_t("x", alpha), dofs, "double")):
        t = np.linspace(0, critical, 2_000_001)
        scale = (
            math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
            / (dof * math.pi) ** 0.5
        )
        central_probability = 2 * np.trapezoid(
            scale * (1 + t**2 / dof) ** (-(dof + 1) / 2), t
        )
        assert 1 - central_probability == pytest.approx(alpha, abs=1e-8)


def test_critical_t_converges_to_normal_quantile():
    assert evaluate(critical_t("x", 0.05), [1e12], "double") == [
        pytest.approx(1.959963985)
    ]


def test_flat_json_fast_path_accepts_only_parseable_objects(spark):
    # Corrupt a synthetic record at every character position.
    valid_json = (
        '{"a\\"é": -10.5e3, "b": "x\\u00e9\\n", "":null,\n"b": true, "c": 0, "d": ""}'
    )
    replacements = ["", *'{}[]",:\\0.-+eu \t\n\x0b\x00\xa0']
    payloads = {
        valid_json[:pos] + replacement + valid_json[pos + num_deleted :]
        for pos in range(len(valid_json) + 1)
        for replacement in replacements
        for num_deleted in (0, 1)
    }
    results_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "x string"
    ).select(
        "x", jsontext.is_flat_json_object("x"), jsontext.parse_json_map("x").isNotNull()
    )
    accepted = {
        payload: is_parsed
        for payload, is_flat, is_parsed in results_df.collect()
        if is_flat
    }
    assert valid_json in accepted and all(accepted.values())
