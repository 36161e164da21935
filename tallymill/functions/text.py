"""Strict parsing of raw text into typed values; malformed input becomes null.

Spark's casts accept surrounding spaces, signs, exponents and partial dates, so each parser first
validates the whole string against the single format agreed with producers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, trim, when

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.times import SECOND

_ID_PATTERN = r"[0-9]{1,18}"
_DECIMAL_PATTERN = r"-?[0-9]{1,15}([.][0-9]{1,3})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_HOURS_MINUTES_PATTERN}:[0-5][0-9](Z|[+-]{_HOURS_MINUTES_PATTERN})"


def normalise_text(text: ColumnOrName) -> Column:
    """Trim and lowercase `text`, giving the canonical form used to compare names."""
    return lower(trim(text))


def parse_id(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return _null_unless_matches(text, _ID_PATTERN).cast("bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain number with at most three decimal places as a decimal(18,3)."""
    return _null_unless_matches(text, _DECIMAL_PATTERN).cast("decimal(18,3)")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm:ss timestamp ending in Z, +HH:mm or -HH:mm into UTC."""
    text = as_column(text)
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    sign = text.substr(20, 1)
    offset = (
        text.substr(21, 2).try_cast("int") * 3600
        + text.substr(24, 2).try_cast("int") * 60
    )
    utc_offset_seconds = (
        when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    )
    return when(
        _is_full_match(text, _TIMESTAMP_PATTERN),
        local_time - lit(SECOND) * utc_offset_seconds,
    )


def _is_full_match(text: ColumnOrName, pattern: str) -> Column:
    # Anchor with `\z` because `$` would also match before a trailing newline.
    return as_column(text).rlike(rf"\A{pattern}\z")


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    return when(_is_full_match(text, pattern), as_column(text))
