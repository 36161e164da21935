"""Registry of all reports, jobs and streams, keyed by name for the CLI."""

from tallymill.jobs import (
    corrections,
    daily_metrics,
    derived_metrics,
    digest,
    downsampling,
    feeds,
    gate,
    protected_totals,
    purge,
    release,
    restatement,
    revenue_report,
    scorecard,
    site_history,
    site_matching,
    usage_mart,
    user_sketches,
    weekly_sheet,
)
from tallymill.plans.metrics import (
    allocation,
    breakdowns,
    changes,
    channels,
    distributions,
    pacing,
    quality,
    rates,
    requests,
    standings,
    tier_moves,
)
from tallymill.plans.sales import backlog, orders, revenue
from tallymill.plans.series import (
    alerts,
    anomalies,
    coherence,
    counters,
    cycles,
    forecast,
    gauges,
    imputation,
    incidents,
    indicators,
    nowcast,
    profiles,
)
from tallymill.plans.usage import (
    attribution,
    audience,
    churn,
    conversion,
    events,
    faults,
    first_purchase,
    navigation,
    releases,
    service,
)
from tallymill.streaming import board, carts, notifications, sessions, visitors, windows

JOBS = (
    feeds.ingest_json_feed,
    feeds.ingest_csv_uploads,
    corrections.merge_reading_corrections,
    site_history.maintain_site_history,
    daily_metrics.build_daily_metrics,
    restatement.restate_daily_metrics,
    digest.backfill_daily_digest,
    derived_metrics.derived_metric_values,
    downsampling.downsample_gauges,
    scorecard.publish_monthly_scorecard,
    revenue_report.publish_revenue_report,
    weekly_sheet.export_weekly_sheet,
    user_sketches.approx_distinct_users,
    purge.purge_deleted_sites,
    gate.gate_reading_loads,
    release.release_held_loads,
    usage_mart.load_usage_mart,
    protected_totals.publish_protected_totals,
    site_matching.match_duplicate_sites,
)
STREAMS = (
    windows.stream_window_metrics,
    sessions.stream_sessions,
    visitors.stream_active_users,
    carts.stream_abandoned_carts,
    board.stream_latest_values,
    notifications.stream_threshold_alerts,
)
REPORTS = (
    quality.audit_reading_quality,
    quality.reporting_coverage,
    quality.arrival_delay_profile,
    channels.combine_reporting_channels,
    breakdowns.metrics_by_territory_as_of,
    breakdowns.metrics_by_tag,
    breakdowns.site_tree_rollup,
    rates.ratio_metrics,
    rates.rate_change_decomposition,
    standings.rank_sites,
    standings.composite_site_index,
    standings.metric_concentration,
    changes.change_contribution,
    changes.like_for_like_growth,
    tier_moves.estimate_tier_move_effects,
    pacing.target_pacing,
    allocation.allocate_site_targets,
    distributions.gauge_percentiles,
    requests.run_metric_requests,
    counters.counter_increase,
    gauges.gauge_time_weighted_mean,
    gauges.fill_series_gaps,
    alerts.alert_episodes,
    incidents.group_alert_incidents,
    anomalies.detect_metric_anomalies,
    anomalies.detect_level_shifts,
    anomalies.detect_stuck_series,
    nowcast.nowcast_daily_totals,
    forecast.forecast_daily_flows,
    coherence.reconcile_site_forecasts,
    imputation.impute_missing_flows,
    cycles.detect_series_periods,
    indicators.find_leading_indicators,
    profiles.cluster_weekly_profiles,
    events.event_window_metrics,
    events.event_sessions,
    audience.active_users,
    audience.cohort_retention,
    audience.user_growth_accounting,
    churn.predict_user_churn,
    conversion.conversion_funnel,
    attribution.attribute_purchases,
    first_purchase.time_to_first_purchase,
    navigation.frequent_event_paths,
    navigation.page_flow_importance,
    faults.explain_error_slices,
    service.approx_latency_percentiles,
    service.error_budget_burn,
    releases.compare_app_releases,
    revenue.revenue_cube,
    orders.order_period_change,
    orders.order_moving_metrics,
    backlog.order_backlog,
)

QUERIES = {query.__name__: query for query in (*JOBS, *STREAMS, *REPORTS)}

# Streaming job classes, keyed by output table name.
STREAM_JOBS = {
    job.OUTPUT.name: job
    for job in (
        windows.WindowMetrics,
        sessions.UserSessions,
        visitors.HourlyUsers,
        carts.CartOutcomes,
        board.LatestValues,
        notifications.ThresholdAlerts,
    )
}
