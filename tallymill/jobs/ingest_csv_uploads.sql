WITH sheets AS (
    SELECT DISTINCT message_id, string_split_regex(payload, '\r?\n') AS all_lines
    FROM feed_messages
    WHERE payload_format = 'csv'
), lines AS (
    SELECT message_id, line_no, heading, string_split(line, ',') AS fields
    FROM (
        SELECT message_id, string_split(all_lines[1], ',') AS heading, unnest(all_lines) AS line,
            generate_subscripts(all_lines, 1)::INTEGER AS line_no
        FROM sheets
    )
    WHERE line_no > 1 AND trim(line, ' ') <> ''
), cells AS (
    SELECT message_id, line_no, generate_subscripts(fields, 1)::INTEGER AS cell_no,
        trim(fields[1], ' ') AS site, trim(fields[2], ' ') AS day_text,
        lower(trim(unnest(heading), ' ')) AS code, trim(unnest(fields), ' ') AS cell
    FROM lines
    WHERE len(fields) = len(heading)
), parsed AS (
    SELECT message_id, line_no, cell_no,
        if(site SIMILAR TO '[0-9]{1,18}', site, NULL)::BIGINT AS site_id,
        CASE WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d' AND day_text NOT LIKE '0000%'
        THEN try_cast(day_text AS DATE) END AS metric_day,
        (SELECT min(metric_id) FROM metric_defs WHERE metric_code = code) AS metric_id,
        CASE WHEN cell SIMILAR TO '-?[0-9]{1,15}([.][0-9]{1,3})?'
        THEN cell END::DECIMAL(18, 3) AS metric_value
    FROM cells
    WHERE cell_no >= 3 AND cell <> ''
)
SELECT *,
    CASE
        WHEN site_id IS NULL THEN 'bad_site'
        WHEN metric_day IS NULL THEN 'bad_day'
        WHEN metric_id IS NULL THEN 'bad_metric'
        WHEN metric_value IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
FROM parsed
UNION ALL
SELECT message_id, line_no, 0, NULL, NULL, NULL, NULL, 'malformed'
FROM lines
WHERE len(fields) <> len(heading)
