"""Date parsing for field records, and date conversion independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbrief.functions.columns import ColumnOrName, as_column

MONTHS = (
    "January February March April May June July August September October November December"
).split()

_DAY_PATTERN = "([0-9]{1,2})"
_YEAR_PATTERN = "([1-9][0-9]{3})"
_SECONDS_PER_DAY = 86_400


def parse_numeric_date(text: ColumnOrName) -> Column:
    """Parse a month/day/year date like ``4/9/2024``; null for other formats or invalid dates."""
    pattern = rf"^([0-9]{{1,2}})/{_DAY_PATTERN}/{_YEAR_PATTERN}\z"
    iso_date = F.regexp_replace(text, pattern, "$3-$1-$2")
    return F.when(as_column(text).rlike(pattern), iso_date.try_cast("date"))


def parse_long_date(text: ColumnOrName) -> Column:
    """Parse a date like ``April 9, 2024``, ignoring case; null for other formats or invalid dates."""
    pattern = rf"(?i)^({'|'.join(MONTHS)}) {_DAY_PATTERN}, {_YEAR_PATTERN}\z"
    month = F.month(F.try_to_date(F.regexp_extract(text, pattern, 1), "MMMM"))
    iso_date = F.regexp_replace(
        text, F.lit(pattern), F.concat(F.lit("$3-"), month, F.lit("-$2"))
    )
    return F.when(as_column(text).rlike(pattern), iso_date.try_cast("date"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
