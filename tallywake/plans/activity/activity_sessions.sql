WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT event_id, user_id, ts, amount_cents FROM activity_log)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session_no
    FROM marked
)
SELECT user_id,
       min(ts) AS session_start,
       max(ts) AS session_end,
       first(event_id ORDER BY ts, event_id) AS first_event_id,
       last(event_id ORDER BY ts, event_id) AS last_event_id,
       count(*) AS n_events,
       coalesce(sum(amount_cents), 0)::BIGINT AS sum_cents
FROM numbered
GROUP BY user_id, session_no
