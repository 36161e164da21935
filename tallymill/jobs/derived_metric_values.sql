WITH RECURSIVE points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), monthly AS (
    SELECT site_id, metric_id, date_trunc('month', observed_at)::DATE AS metric_month,
        sum(metric_value)::DECIMAL(28, 3) AS total_value
    FROM points JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'flow'
    GROUP BY ALL
), paths (metric_id, reached_id, kind, weight, passed) AS (
    SELECT metric_id, metric_id, metric_kind, 1::DOUBLE, []::BIGINT[]
    FROM metric_defs
    WHERE metric_kind = 'derived'
    UNION ALL
    SELECT p.metric_id, t.input_metric_id,
        if(list_contains(p.passed, t.input_metric_id), 'loop', d.metric_kind),
        p.weight * t.factor, list_append(p.passed, p.reached_id)
    FROM paths p
    LEFT JOIN metric_terms t ON t.metric_id = p.reached_id
    LEFT JOIN metric_defs d ON d.metric_id = t.input_metric_id
    WHERE p.kind = 'derived'
), resolved AS (
    SELECT metric_id, max(len(passed))::INTEGER AS formula_depth
    FROM paths
    GROUP BY ALL
    HAVING bool_and(weight IS NOT NULL AND coalesce(kind IN ('flow', 'derived'), false))
)
SELECT r.metric_id, site_id, metric_month, formula_depth, sum(weight * total_value) AS derived_value
FROM resolved r
JOIN paths p ON p.metric_id = r.metric_id
JOIN monthly m ON m.metric_id = p.reached_id
GROUP BY ALL
