WITH points AS (
    SELECT * FROM readings
    WHERE site_id IS NOT NULL AND metric_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
    ) = 1
), entries AS (
    SELECT reading_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM points
), usable AS (
    SELECT reading_id, lower(trim(tag.tag_key, ' ')) AS tag_key, tag.tag_value
    FROM entries
    WHERE trim(tag.tag_key, ' ') <> ''
    QUALIFY place = max(place) OVER (PARTITION BY reading_id, lower(trim(tag.tag_key, ' ')))
)
SELECT metric_id, tag_key, tag_value,
    count(*) AS point_count, count(DISTINCT site_id) AS site_count, avg(metric_value) AS mean_value
FROM points LEFT JOIN usable USING (reading_id)
GROUP BY ALL
