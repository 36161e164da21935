"""Tests for feed ingestion. The payloads are synthetic, and some are deliberately malformed."""

import json

import pytest

from tallymill.jobs import feeds
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_at
from tests.support.tables import HEAT, VISITS, at, message, on

NOON = at("01-31 12:00")


def make_report_json(points, site="17", time="2024-02-01T00:00:00+12:00"):
    return json.dumps({"site": site, "at": time, "points": points})


def test_json_points_are_parsed_or_quarantined_with_raw_payload(
    spark, tables, output_dir
):
    mixed_payload = make_report_json(
        [{"metric": " Visits ", "value": 12}, {"metric": "heat", "value": "n/a"}, 5]
    )
    messages = [
        message(1, "json", mixed_payload),
        message(1, "json", mixed_payload),
        message(2, "json", make_report_json([])),
        message(3, "json", None),
        message(
            4,
            "json",
            make_report_json([{"metric": "heat", "value": "1"}], site=17, time="today"),
        ),
        message(5, "xml", mixed_payload),
    ]
    assert_same_rows(
        feeds.ingest_json_feed(spark, tables(feed_messages=messages), output_dir),
        [
            (1, 1, 17, NOON, VISITS, 12, "ok"),
            (1, 2, 17, NOON, HEAT, None, "bad_value"),
            (1, 3, 17, NOON, None, None, "bad_metric"),
            (2, 0, None, None, None, None, "malformed"),
            (3, 0, None, None, None, None, "malformed"),
            (4, 1, 17, None, HEAT, 1, "bad_time"),
        ],
    )
    assert feeds.JSON_POINTS.at(spark, output_dir).read([on("01-01")]).count() == 1
    quarantined = feeds.JSON_QUARANTINE.at(spark, output_dir).read().collect()
    assert {row.raw_text for row in quarantined if row.message_id == 1} == {
        mixed_payload
    }


def test_double_encoded_json_point_is_rejected(spark, tables):
    point = {"metric": "visits", "value": "1", "note": 'a "quote" and a \\'}
    double_encoded = make_report_json(
        [json.dumps(point), point, "{'metric': 'visits', 'value': '1'}", [point]]
    )
    unicode_escaped = make_report_json(
        [json.dumps({"metric": "visits", "value": 1})]
    ).replace('\\"', "\\u0022")
    input_dir = tables(
        feed_messages=[
            message(1, "json", double_encoded),
            message(2, "json", unicode_escaped),
        ]
    )
    result = feeds.ingest_json_feed(spark, input_dir)
    assert_same_rows(
        result.filter("status != 'bad_metric'"), [(1, 2, 17, NOON, VISITS, 1, "ok")]
    )
    assert result.count() == 5


def test_csv_cells_are_mapped_by_upload_header(spark, tables, output_dir):
    csv_text = "site,day,HEAT, visits \r\n1,2024-01-05,,3\r\n  \r\n1,2024-01-05\r\nx,2024-02-30,1, "
    input_dir = tables(feed_messages=[message(1, "csv", csv_text)])
    assert_same_rows(
        feeds.ingest_csv_uploads(spark, input_dir, output_dir),
        [
            (1, 2, 4, 1, on("01-05"), VISITS, 3, "ok"),
            (1, 4, 0, None, None, None, None, "malformed"),
            (1, 5, 3, None, None, HEAT, 1, "bad_site"),
        ],
    )
    raw_lines = feeds.CSV_QUARANTINE.at(spark, output_dir).read().select("raw_text")
    assert_same_rows(raw_lines, [("1,2024-01-05",), ("x,2024-02-30,1, ",)])


@pytest.mark.parametrize("table", [feeds.JSON_POINTS, feeds.JSON_QUARANTINE])
def test_rerun_after_failure_writes_missing_rows(spark, tables, output_dir, table):
    payload = make_report_json(
        [{"metric": "heat", "value": "1"}, {"metric": "cold", "value": "1"}]
    )
    first = message(1, "json", payload)
    second = message(2, "json", payload)
    with stopped_at(table, version=1):
        feeds.ingest_json_feed(spark, tables(feed_messages=[first]), output_dir)

    result = feeds.ingest_json_feed(
        spark, tables(feed_messages=[first, second]), output_dir
    )
    assert_same_rows(
        result.select("message_id", "status"),
        [(1, "ok"), (1, "bad_metric"), (2, "ok"), (2, "bad_metric")],
    )


def test_message_is_ingested_once_even_if_metric_definitions_change(
    spark, tables, output_dir
):
    payload = make_report_json([{"metric": "heat", "value": "1"}])
    first = message(1, "json", payload)
    second = message(2, "json", payload)
    feeds.ingest_json_feed(
        spark, tables(feed_messages=[first], metric_defs=[]), output_dir
    )
    for _ in range(2):
        result = feeds.ingest_json_feed(
            spark, tables(feed_messages=[first, second]), output_dir
        )
    assert_same_rows(
        result.select("message_id", "status"), [(1, "bad_metric"), (2, "ok")]
    )
