WITH judged AS (
    SELECT DISTINCT *, EXISTS (
        FROM profile_changes AS change
        WHERE is_deleted AND change.user_id = event.user_id AND changed_at >= event.received_at
    ) AS is_erased
    FROM activity_log AS event
)
SELECT * REPLACE (if(is_erased, NULL, user_id) AS user_id, if(is_erased, NULL, props) AS props)
FROM judged
