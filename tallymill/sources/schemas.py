"""Declared schemas for all input tables. All timestamps are UTC.

`readings`, `feed_messages`, `usage_events` and `site_changes` are logs with at-least-once delivery:
their ID and `received_at` are never null, and rows that share an ID are exact duplicates.
In the reference tables, `orders` and `customer`, the first column is the primary key.
All other columns are nullable, and referential integrity is not guaranteed.
"""

INPUT_SCHEMAS = {
    "readings": """
        reading_id bigint, site_id bigint, metric_id bigint,
        observed_at timestamp_ntz, received_at timestamp_ntz, metric_value decimal(18,3),
        tags array<struct<tag_key: string, tag_value: string>>, remark string
    """,
    "feed_messages": """
        message_id bigint, received_at timestamp_ntz, payload_format string, payload string
    """,
    "usage_events": """
        event_id bigint, user_id bigint, site_id bigint, event_name string,
        occurred_at timestamp_ntz, received_at timestamp_ntz,
        latency_ms int, amount decimal(12,2), page_path string,
        device struct<platform: string, app_version: string>
    """,
    "site_changes": """
        change_id bigint, site_id bigint, op string,
        changed_at timestamp_ntz, received_at timestamp_ntz, territory string, tier string
    """,
    "sites": "site_id bigint, parent_site_id bigint, site_name string, opened_on date",
    "metric_targets": """
        target_id bigint, site_id bigint, metric_id bigint, target_month date,
        target_value decimal(18,3), weight int, set_at timestamp_ntz
    """,
    "metric_defs": """
        metric_id bigint, metric_code string, metric_kind string, unit string,
        min_value decimal(18,3), max_value decimal(18,3),
        higher_is_better boolean, per_metric_id bigint
    """,
    "metric_terms": "term_id bigint, metric_id bigint, input_metric_id bigint, factor decimal(9,3)",
    "alert_rules": """
        rule_id bigint, metric_id bigint, site_id bigint, comparator string,
        threshold decimal(18,3), min_points int, severity string
    """,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "lineitem": """
        l_orderkey bigint, l_extendedprice double, l_discount double, l_shipdate timestamp_ntz
    """,
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string
    """,
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}
