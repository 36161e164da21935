"""Parse raw JSON and CSV messages into typed measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    split,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from tallymill.functions import first_matching_condition
from tallymill.functions.payloads import parse_json_text, strip_escaped_quotes
from tallymill.functions.text import (
    normalise_text,
    parse_date,
    parse_id,
    parse_timestamp,
    parse_decimal,
)
from tallymill.functions.times import month_of
from tallymill.operators.skew import lookup_join

JSON_PAYLOAD_SCHEMA = "struct<site: string, at: string, points: array<string>>"
JSON_POINT_SCHEMA = "struct<metric: string, value: string>"
_MESSAGE_COLUMNS = ("message_id", "received_at")


def select_messages_by_format(
    feed_messages: DataFrame, payload_format: str
) -> DataFrame:
    """Return the messages in the given format ('json' or 'csv'), deduplicated by `message_id`."""
    filtered = feed_messages.filter(col("payload_format") == payload_format)
    return filtered.select(*_MESSAGE_COLUMNS, "payload").dropDuplicates(["message_id"])


def parse_json_reports(messages: DataFrame, metric_defs: DataFrame) -> DataFrame:
    """Parse JSON messages into one row per point.

    A message without points yields a single row with `point_no` 0.
    """
    # Parse points individually so that a malformed one does not invalidate the rest. Do so before
    # exploding, otherwise Spark would copy the whole payload for each point.
    has_points = size("report.points") > 0
    reports = messages.withColumn(
        "report", parse_json_text("payload", JSON_PAYLOAD_SCHEMA)
    ).select(
        *_MESSAGE_COLUMNS,
        when(has_points, parse_id("report.site")).alias("site_id"),
        when(has_points, parse_timestamp("report.at")).alias("observed_at"),
        _parse_points(col("payload"), col("report.points")).alias("points"),
        col("payload").alias("raw_text"),
    )
    points = reports.select(
        "*", posexplode_outer("points").alias("index", "point")
    ).select(
        *_MESSAGE_COLUMNS,
        zeroifnull(col("index") + 1).alias("point_no"),
        "site_id",
        "observed_at",
        month_of("observed_at").alias("observed_month"),
        normalise_text("point.metric").alias("metric_code"),
        parse_decimal("point.value").alias("metric_value"),
        "raw_text",
    )
    checks = {
        "malformed": col("point_no") == 0,
        "bad_site": col("site_id").isNull(),
        "bad_time": col("observed_at").isNull(),
    }
    return _with_validation_status(points, metric_defs, checks)


def parse_csv_sheets(messages: DataFrame, metric_defs: DataFrame) -> DataFrame:
    """Parse CSV messages into one row per non-empty metric cell.

    The header is `site,day` followed by metric codes, which may vary by sheet. Cells are unquoted.
    A line whose cell count differs from the header's yields a single row with `cell_no` 0.
    """
    lines = (
        messages.select(*_MESSAGE_COLUMNS, split("payload", r"\r?\n").alias("lines"))
        .withColumn("header", split(col("lines")[0], ","))
        .select(
            *_MESSAGE_COLUMNS, "header", posexplode("lines").alias("line_index", "line")
        )
        .filter((col("line_index") > 0) & (trim("line") != ""))
        .withColumn("cells", split("line", ","))
        .withColumn("cells", when(size("cells") == size("header"), col("cells")))
        .withColumn("site_id", parse_id(trim(get("cells", 0))))
        .withColumn("metric_day", parse_date(trim(get("cells", 1))))
    )
    index, cell = col("index"), trim("cell")
    cells = (
        lines.select("*", posexplode_outer("cells").alias("index", "cell"))
        .filter(index.isNull() | ((index >= 2) & (cell != "")))
        .select(
            *_MESSAGE_COLUMNS,
            (col("line_index") + 1).alias("line_no"),
            zeroifnull(index + 1).alias("cell_no"),
            "site_id",
            "metric_day",
            month_of("metric_day").alias("metric_month"),
            normalise_text(get("header", index)).alias("metric_code"),
            parse_decimal(cell).alias("metric_value"),
            col("line").alias("raw_text"),
        )
    )
    checks = {
        "malformed": col("cell_no") == 0,
        "bad_site": col("site_id").isNull(),
        "bad_day": col("metric_day").isNull(),
    }
    return _with_validation_status(cells, metric_defs, checks)


def _parse_points(payload: Column, raw_points: Column) -> Column:
    """Parse array elements that are non-empty JSON objects; all other elements become null."""

    def parse_point(raw_point: Column, stripped_point: Column) -> Column:
        return when(
            stripped_point.contains('"'), from_json(raw_point, JSON_POINT_SCHEMA)
        )

    # A JSON string can only contain a quote if it is escaped, so most payloads skip the reparse.
    stripped = parse_json_text(strip_escaped_quotes(payload), JSON_PAYLOAD_SCHEMA)[
        "points"
    ]
    return zip_with(
        raw_points,
        when(payload.contains("\\"), stripped).otherwise(raw_points),
        parse_point,
    )


def _with_validation_status(
    df: DataFrame, metric_defs: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    """Look up `metric_id` and set `status` to the first failed check, or 'ok' if none fails.

    `raw_text` is retained only for invalid rows.
    """
    metric_ids = metric_defs.groupBy("metric_code").agg(
        F.min("metric_id").alias("metric_id")
    )
    failure_reason = first_matching_condition(
        checks
        | {
            "bad_metric": col("metric_id").isNull(),
            "bad_value": col("metric_value").isNull(),
        }
    )
    return (
        lookup_join(df, metric_ids, ["metric_code"], "left")
        .withColumn("status", coalesce(failure_reason, lit("ok")))
        .withColumn("raw_text", when(col("status") != "ok", col("raw_text")))
        .drop("metric_code")
    )
