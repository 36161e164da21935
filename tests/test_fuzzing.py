"""Seeded fuzz tests for the parsers and CSV export, using synthetic and corrupted text."""

import json
from random import Random

from tallymill.functions.payloads import parse_json_text
from tallymill.jobs.weekly_sheet import export_weekly_sheet
from tests.support.compare import assert_same_rows
from tests.support.tables import VISITS, create_df, reading


def test_json_parsing_matches_standard_library(spark):
    rng = Random(3)
    valid_json = (
        '{"v": -12.50, "w": [true, null, {"x": "a\\"1, \\\\"}, 3e2], "z": "\\u00e9 7}"}'
    )
    payloads = set()
    while len(payloads) < 5000:
        text = valid_json
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *'{}[]",:\\-+.e01 \n\tx'])
            text = text[:start] + insertion + text[start + rng.choice([0, 1, 3, 99]) :]
        payloads.add(text)

    def parse_with_stdlib(text):
        try:
            document = json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            return None
        return document.get("v") if isinstance(document, dict) else None

    payloads_df = create_df(spark, [(text,) for text in payloads], "payload string")
    parsed_df = payloads_df.select(
        "payload", parse_json_text("payload", "struct<v: string>")["v"]
    )
    assert_same_rows(parsed_df, [(text, parse_with_stdlib(text)) for text in payloads])


def test_csv_export_round_trips_arbitrary_site_names(spark, tables):
    rng = Random(5)
    alphabet = ',,""\\\\ \t\r\n\n#\'a\0\x1f\x85\u2028\ufeffé北😀'
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)]
    input_dir = tables(
        sites=[
            {"site_id": site_id, "site_name": name}
            for site_id, name in enumerate(names)
        ],
        readings=[
            reading(site_id, VISITS, "01-01", 1) for site_id in range(len(names))
        ],
    )
    exported_df = export_weekly_sheet(spark, input_dir).select("site_id", "site_name")
    assert_same_rows(exported_df, enumerate(names))
