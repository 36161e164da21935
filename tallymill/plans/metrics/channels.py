"""Daily flow totals reconciled across the three site reporting channels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tallymill.functions import all_not_null, first_matching_condition
from tallymill.functions.times import day_of
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.messages import (
    select_messages_by_format,
    parse_csv_sheets,
    parse_json_reports,
)
from tallymill.operators.points import (
    POINT_KEY,
    SERIES_KEY,
    filter_by_metrics,
    filter_valid_points,
)
from tallymill.plans.inputs import read_points_for_metrics
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table


def combine_reporting_channels(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute daily flow totals from readings, falling back to JSON reports, then CSV sheets.

    Channels are never summed, since that could double-count a day. `channel` is the highest-priority
    channel with data, in the order above, and `spread` is the max minus the min across channels.
    Values outside the metric's range, such as sentinels for failed measurements, are ignored.
    """
    messages = read_table(spark, input_dir, "feed_messages")
    metric_defs = read_table(spark, input_dir, "metric_defs")
    flow_defs = metric_defs.filter(col("metric_kind") == "flow")
    reports = parse_json_reports(
        select_messages_by_format(messages, "json"), metric_defs
    )
    sheets = parse_csv_sheets(select_messages_by_format(messages, "csv"), metric_defs)
    sheets = sheets.withColumnRenamed("metric_day", "observed_at")
    channels = {
        "readings": read_points_for_metrics(spark, input_dir, flow_defs, scope),
        "json": _get_latest_valid_values(
            filter_by_metrics(reports, flow_defs), "point_no"
        ),
        "csv": _get_latest_valid_values(
            filter_by_metrics(sheets, flow_defs), "line_no", "cell_no"
        ),
    }
    day = day_of("observed_at").alias("metric_day")
    channel_values = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            filter_valid_points(
                points.filter(scope.covers("observed_at")), flow_defs
            ).select(*SERIES_KEY, day, col("metric_value").alias(channel))
            for channel, points in channels.items()
        ),
    )
    return (
        channel_values.groupBy(*SERIES_KEY, "metric_day")
        .agg(*(F.sum(channel).alias(channel) for channel in channels))
        .select(
            *SERIES_KEY,
            "metric_day",
            first_matching_condition(
                {channel: all_not_null(channel) for channel in channels}
            ).alias("channel"),
            coalesce(*channels).alias("day_value"),
            (greatest(*channels) - least(*channels))
            .cast("decimal(28,3)")
            .alias("spread"),
        )
    )


def _get_latest_valid_values(parsed: DataFrame, *position_cols: str) -> DataFrame:
    """Return the latest valid value per site, metric and time, by arrival then message position."""
    order_cols = ["received_at", "message_id", *position_cols]
    return get_latest_per_key(
        parsed.filter(col("status") == "ok"), POINT_KEY, order_cols, ["metric_value"]
    )
