"""Strict JSON parsing that rejects non-standard input and preserves numeric literals verbatim."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    when,
    xxhash64,
)

from tallymill.functions import ColumnOrName, as_column, bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# From the previous match, skip strings and punctuation, then capture a number in value position.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-]++)*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(["\\]|u0022)'


def parse_json_text(payload: ColumnOrName, schema: str) -> Column:
    """Parse one JSON document into `schema`, whose leaf fields are strings; null if invalid.

    This works around two `from_json` limitations. It reformats unquoted numbers (12345678.5 becomes
    1.23456785E7), so they are quoted first. It also returns partial results for truncated documents
    or ones with trailing garbage, so the payload is wrapped in an envelope whose last field, a
    checksum of the payload, is only parsed after exactly one complete value.
    """
    checksum = xxhash64(payload).cast("string")
    quoted = regexp_replace(as_column(payload), _NEXT_NUMBER_PATTERN, '$1"$2"')
    envelope = concat(lit('{"body":['), quoted, lit('],"seal":"'), checksum, lit('"}'))
    parsed = from_json(
        envelope, f"body array<{schema}>, seal string", _STRICT_JSON_OPTIONS
    )

    def extract_body(record: Column) -> Column:
        return when(
            (record["seal"] == checksum) & (size(record["body"]) == 1),
            record["body"][0],
        )

    return bind(parsed, extract_body)


def strip_escaped_quotes(payload: ColumnOrName) -> Column:
    """Replace escaped quotes and backslashes with underscores, preserving the JSON structure.

    When parsed as text, an object is indistinguishable from a string containing a serialized
    object. In the returned copy the two can be told apart.
    """
    return regexp_replace(as_column(payload), _ESCAPED_QUOTE_OR_BACKSLASH, "_")
