"""Text normalization and matching. Whitespace always means the Unicode ``White_Space`` property."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, as_column

WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
NON_SPACE_PATTERN = r"\P{IsWhite_Space}"

# An unsigned number in free text, with optional thousands separators and decimals.
NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(NON_SPACE_PATTERN)


def fold_ascii_case(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, which is enough for labels and avoids loading Unicode tables."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with one space, skipping the common case of a single space."""
    return F.regexp_replace(text, f"{SPACE_PATTERN}(?:{SPACE_PATTERN}++|(?<! ))", " ")


def normalize_newlines(text: ColumnOrName) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    line_feed = F.lit("\n")
    return F.replace(F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed)


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def first_match(text: ColumnOrName, patterns: Mapping[str, str]) -> Column:
    """Return the key of the first entry in ``patterns`` that matches whole words, ignoring case."""
    text = as_column(text)
    matches = (
        F.when(text.rlike(rf"(?i)\b(?:{patterns[name]})(?!\w)"), name)
        for name in patterns
    )
    return F.coalesce(*matches)


def word_count(text: ColumnOrName) -> Column:
    """Count the whitespace-delimited tokens in the text."""
    return F.regexp_count(text, F.lit(f"{NON_SPACE_PATTERN}++")).cast("long")


def has_bullets(text: ColumnOrName) -> Column:
    """Return whether any line is a bulleted list item."""
    return as_column(text).rlike(r"(?dm)^[ \t]*+[-*•] ")


def shortest_figure(figure: Column) -> Column:
    """Normalize a numeric string, e.g. ``031,200.50`` to ``31200.5``.

    The result stays a string so that long numbers do not lose precision.
    """
    digits = F.replace(figure, F.lit(","))
    return F.regexp_replace(digits, r"^0+(?=[0-9])|\.0+\z|(\.[0-9]*[1-9])0+\z", "$1")


def figures(text: ColumnOrName) -> Column:
    """Extract all numbers from the text as normalized strings."""
    return F.transform(find_all(text, NUMBER_PATTERN), shortest_figure)
