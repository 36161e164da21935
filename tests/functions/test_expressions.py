"""Tests for column expressions, using synthetic values that include deliberately malformed text."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import lit

from tallymill.functions import numeric, text, times
from tallymill.functions.payloads import parse_json_text
from tallymill.functions.tags import normalise_tags
from tests.support.tables import at, create_df, on


@pytest.fixture
def check(spark):
    """Return a function that checks an expression on column `x` against (input, expected) pairs."""

    def assert_results(expression, data_type, cases):
        df = create_df(spark, [(value,) for value, _ in cases], f"x {data_type}")
        results = [result for (result,) in df.select(expression).collect()]
        assert results == [expected for _, expected in cases]

    return assert_results


def test_parse_id_accepts_only_ascii_digits(check):
    invalid = ["", " 1", "+1", "-1", "1.0", "1\n", "١٢", "9" * 19, None]
    cases = [("007", 7), ("9" * 18, 10**18 - 1), *((value, None) for value in invalid)]
    check(text.parse_id("x"), "string", cases)


def test_parse_decimal_accepts_only_plain_notation(check):
    valid = ["0", "-12.5", "999999999999999.999"]
    invalid = ["1e3", "12,5", ".5", "5.", "+4", "0.0001", "1" * 16, "NaN", "7\n", None]
    cases = [(value, Decimal(value)) for value in valid] + [
        (value, None) for value in invalid
    ]
    check(text.parse_decimal("x"), "string", cases)


def test_parse_date_rejects_invalid_dates(check):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
        "2024-01",
        "0000-01-01",
        "2024-01-01T00",
    ]
    check(
        text.parse_date("x"),
        "string",
        [("2024-02-29", on("02-29")), *((value, None) for value in invalid)],
    )


def test_parse_timestamp_requires_offset_and_converts_to_utc(check):
    cases = [
        ("2024-03-10T02:30:00Z", at("03-10 02:30")),
        ("2024-03-01T05:00:00+05:30", at("02-29 23:30")),
        ("2024-01-01T00:00:00-00:45", at("01-01 00:45")),
        ("2024-01-01T00:00:00", None),
        ("2024-01-01T24:00:00Z", None),
        ("2024-01-01T00:00:60Z", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-01-01 00:00:00Z", None),
    ]
    check(text.parse_timestamp("x"), "string", cases)


def test_parse_json_requires_single_well_formed_document(check):
    invalid = [
        '{"v": "1"',
        '{"v": "1"} x',
        '{"v": "1"}, {}',
        '{"v": "1"}]}',
        "{'v': '1'}",
        "",
    ]
    invalid += [
        '{"v": NaN}',
        '{"v": 01}',
        '{"v": "1", 2: 3}',
        '[{"v": "1"}]',
        '{"v": "1",}',
        None,
    ]
    cases = [
        (' {"w": [1, {}], "v": "1"}\n', "1"),
        *((payload, None) for payload in invalid),
    ]
    check(parse_json_text("x", "struct<v: string>")["v"], "string", cases)


def test_parse_json_preserves_number_literals(check):
    numbers = ["17", "-0", "12.50", "1e3", "12345678.5", "999999999999999.999"]
    cases = [
        (f'{{"note": "a \\" 5, b", "v": {number} }}', number) for number in numbers
    ]
    cases.append(('{"note": "%s", "v": 1}' % ("\\n1," * 50_000), "1"))
    check(parse_json_text("x", "struct<v: string>")["v"], "string", cases)


def test_normalise_tags_keeps_last_value_per_key(check):
    tags = [("crew", "z"), None, ("B", None), (" CREW ", "a"), (" ", "x"), (None, "y")]
    cases = [(tags, [("b", None), ("crew", "a")]), ([], []), (None, None)]
    check(
        normalise_tags("x"), "array<struct<tag_key: string, tag_value: string>>", cases
    )


def test_floor_time_ignores_dst_and_handles_pre_epoch_timestamps(check):
    cases = [
        (at("03-10 02:59:59.999999"), at("03-10 02:45")),
        (at("11-03 01:15"), at("11-03 01:15")),
        (datetime(1969, 12, 31, 23, 59), datetime(1969, 12, 31, 23, 45)),
    ]
    check(times.floor_time("x", timedelta(minutes=15)), "timestamp_ntz", cases)


def test_epoch_micros_is_exact_regardless_of_session_time_zone(check):
    timestamps = [datetime.min, datetime.max, at("03-10 02:30:00.000001")]
    cases = [
        (timestamp, times.to_micros(timestamp - times.EPOCH))
        for timestamp in timestamps
    ]
    check(times.epoch_micros("x"), "timestamp_ntz", [*cases, (None, None)])


def test_weeks_start_on_monday(check):
    cases = [
        (at("01-07 23:59"), on("01-01")),
        (datetime(1969, 12, 28), date(1969, 12, 22)),
    ]
    check(times.week_of("x"), "timestamp_ntz", cases)


def test_non_finite_numbers_become_null(check):
    check(
        numeric.finite_or_null("x"),
        "double",
        [(-1.5, -1.5), (nan, None), (inf, None), (-inf, None)],
    )


def test_relative_change_divides_by_absolute_previous_value(check):
    check(
        numeric.relative_change(lit(5), "x"),
        "double",
        [(4.0, 0.25), (-5.0, 2.0), (0.0, None)],
    )


def test_array_median_is_exact_for_decimals(check):
    low, high = Decimal("0.001"), Decimal("0.002")
    cases = [([low, high], Decimal("0.0015")), ([low, high, low], low), ([], None)]
    check(numeric.array_median("x"), "array<decimal(28,3)>", cases)
