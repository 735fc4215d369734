"""Parse a page summary into headings, sections and statements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, record
from fieldbrief.functions.text import NON_SPACE_PATTERN, SPACE_PATTERN, find_all, strip

# The three sections expected in a page summary.
SECTIONS = ("ground_truth", "technical_understanding", "sales_takeaway")
OTHER_SECTION = "other"

# A heading is a line whose ASCII letters spell a section name; markup and numbering are ignored.
_DECORATION_PATTERN = r"[^a-z\n]*+"
_SECTION_PATTERNS = {
    section: _DECORATION_PATTERN.join(section.replace("_", "")) for section in SECTIONS
}
HEADING_PATTERN = rf"(?dim)^{_DECORATION_PATTERN}(?:{'|'.join(_SECTION_PATTERNS.values())}){_DECORATION_PATTERN}$"

# A statement ends at a line feed, or at whitespace following ".", "!" or "?".
_STATEMENT_PATTERN = rf"{NON_SPACE_PATTERN}++(?:(?<![.!?])[{SPACE_PATTERN}&&[^\n]]++{NON_SPACE_PATTERN}++)*+"


def extract_headings(text: ColumnOrName) -> Column:
    """Return the section name of each heading, in order of appearance."""

    def match_section(heading: Column) -> Column:
        matches = (
            F.when(heading.rlike(f"(?i){pattern}"), name)
            for name, pattern in _SECTION_PATTERNS.items()
        )
        return F.coalesce(*matches)

    return F.transform(find_all(text, HEADING_PATTERN), match_section)


def strip_headings(text: ColumnOrName) -> Column:
    """Replace each heading with an empty line."""
    return F.regexp_replace(text, HEADING_PATTERN, "")


def sections_of(text: ColumnOrName) -> Column:
    """Split text at its headings into structs of ``section`` and stripped ``body``.

    Any non-blank text before the first heading is returned first, as ``OTHER_SECTION``.
    """
    section_names = F.array_prepend(extract_headings(text), OTHER_SECTION)
    sections = F.zip_with(
        section_names,
        F.split(text, HEADING_PATTERN),
        lambda name, body: record(section=name, body=strip(body)),
    )
    return F.filter(
        sections, lambda section, index: (index > 0) | (section["body"] != "")
    )


def statements_of(text: ColumnOrName) -> Column:
    """Split text into stripped sentences and list items, excluding headings."""
    return find_all(strip_headings(text), _STATEMENT_PATTERN)
