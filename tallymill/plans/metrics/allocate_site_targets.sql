WITH RECURSIVE points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), targets AS (
    SELECT site_id AS target_site_id, metric_id, target_value,
        date_trunc('month', target_month)::DATE AS metric_month
    FROM metric_targets JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'flow' AND site_id IS NOT NULL AND target_month IS NOT NULL
    QUALIFY target_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, metric_month ORDER BY set_at DESC NULLS LAST, target_id DESC
    ) = 1
), subtrees (target_site_id, site_id) AS (
    SELECT site_id, site_id FROM sites
    UNION
    SELECT t.target_site_id, s.site_id FROM subtrees t JOIN sites s ON s.parent_site_id = t.site_id
), pasts AS (
    SELECT target_site_id, t.metric_id, metric_month, s.site_id,
        sum(metric_value)::DECIMAL(28, 3) AS past_total
    FROM targets t JOIN subtrees s USING (target_site_id)
    JOIN points p ON p.site_id = s.site_id AND p.metric_id = t.metric_id
    WHERE s.site_id <> target_site_id AND observed_at < metric_month AND metric_value > 0
    GROUP BY ALL
), shares AS (
    SELECT *, coalesce(
        past_total::DOUBLE / sum(past_total) OVER (PARTITION BY target_site_id, metric_id, metric_month), 1
    ) AS site_share
    FROM targets LEFT JOIN pasts USING (target_site_id, metric_id, metric_month)
    WHERE target_site_id IN (SELECT target_site_id FROM subtrees WHERE site_id <> target_site_id)
)
SELECT target_site_id, metric_id, metric_month, site_id, past_total, site_share,
    site_share * target_value AS allocated_value
FROM shares
