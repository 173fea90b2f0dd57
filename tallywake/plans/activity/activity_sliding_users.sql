WITH copies AS (
    SELECT app_id, user_id, (ts::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start
    FROM (SELECT DISTINCT event_id, app_id, user_id, ts FROM activity_log)
    WHERE ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, app_id,
       count(*) AS n_events,
       count(DISTINCT user_id) AS n_users
FROM copies
GROUP BY window_start, app_id
