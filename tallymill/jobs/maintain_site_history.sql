WITH changes AS (
    SELECT site_id, changed_at, if(op = 'delete', [], [territory, tier]) AS state
    FROM site_changes
    WHERE site_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY site_id, changed_at ORDER BY received_at DESC, change_id DESC
    ) = 1
), turns AS (
    SELECT * FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY site_id ORDER BY changed_at) AS valid_to
    FROM turns
)
SELECT site_id, changed_at AS valid_from, valid_to, state[1] AS territory, state[2] AS tier,
    valid_to IS NULL AS is_current
FROM periods
WHERE len(state) > 0
