WITH once AS (
    SELECT DISTINCT event_id, user_id, lower(trim(event_name, ' ')) AS name, occurred_at, amount,
        page_path
    FROM usage_events WHERE occurred_at IS NOT NULL
), touches AS (
    SELECT p.event_id, date_trunc('month', p.occurred_at)::DATE AS purchase_month, p.amount,
        v.page_path,
        row_number() OVER (PARTITION BY p.event_id ORDER BY v.occurred_at, v.event_id) AS place,
        count(*) OVER (PARTITION BY p.event_id) AS places
    FROM (FROM once WHERE name = 'purchase' AND amount IS NOT NULL) p
    LEFT JOIN (FROM once WHERE name = 'view' AND page_path IS NOT NULL) v ON v.user_id = p.user_id
        AND v.occurred_at < p.occurred_at AND v.occurred_at >= p.occurred_at - INTERVAL 168 HOUR
)
SELECT purchase_month, page_path, count(DISTINCT event_id) AS purchase_count,
    sum(if(place = 1, amount, 0))::DECIMAL(22, 2) AS first_amount,
    sum(if(place = places, amount, 0))::DECIMAL(22, 2) AS last_amount,
    sum(amount::DOUBLE / places) AS linear_amount
FROM touches
GROUP BY ALL
