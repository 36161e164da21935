WITH messages AS (
    SELECT DISTINCT message_id, if(json_valid(payload), payload, NULL) AS body
    FROM feed_messages
    WHERE payload_format = 'json'
), elements AS (
    SELECT message_id, body ->> '$.site' AS site, body ->> '$.at' AS stamp,
        unnest(body -> '$.points[*]') AS point,
        generate_subscripts(body -> '$.points[*]', 1)::INTEGER AS point_no
    FROM messages
), parsed AS (
    SELECT message_id, point_no,
        if(site SIMILAR TO '[0-9]{1,18}', site, NULL)::BIGINT AS site_id,
        CASE WHEN stamp NOT LIKE '0000%' AND stamp SIMILAR TO
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
        THEN try_cast(stamp[:19] AS TIMESTAMP)
            - coalesce(try_cast(ltrim(stamp[20:], '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
        END AS observed_at,
        (
            SELECT min(metric_id) FROM metric_defs
            WHERE metric_code = lower(trim(point ->> '$.metric', ' '))
        ) AS metric_id,
        CASE WHEN (point ->> '$.value') SIMILAR TO '-?[0-9]{1,15}([.][0-9]{1,3})?'
        THEN point ->> '$.value' END::DECIMAL(18, 3) AS metric_value
    FROM elements
)
SELECT message_id, coalesce(point_no, 0) AS point_no, site_id, observed_at, metric_id, metric_value,
    CASE
        WHEN parsed.point_no IS NULL THEN 'malformed'
        WHEN site_id IS NULL THEN 'bad_site'
        WHEN observed_at IS NULL THEN 'bad_time'
        WHEN metric_id IS NULL THEN 'bad_metric'
        WHEN metric_value IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
FROM messages LEFT JOIN parsed USING (message_id)
