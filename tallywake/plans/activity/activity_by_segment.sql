WITH timed AS (
    SELECT DISTINCT event_id, user_id, app_id, ts, amount_cents
    FROM activity_log
    WHERE ts IS NOT NULL
), versions AS (
    SELECT user_id, changed_at, CASE WHEN NOT is_deleted THEN segment END AS segment
    FROM profile_changes
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT ts::DATE AS event_date, platform, segment,
       count(*) AS n_events,
       count(DISTINCT timed.user_id) AS n_users,
       coalesce(sum(amount_cents), 0)::BIGINT AS sum_cents
FROM timed
ASOF LEFT JOIN versions ON timed.user_id = versions.user_id AND ts >= changed_at
LEFT JOIN apps USING (app_id)
GROUP BY event_date, platform, segment
