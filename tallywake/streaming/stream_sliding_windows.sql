WITH copies AS (
    SELECT app_id, amount_cents,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT event_id, app_id, ts, received_at, amount_cents FROM activity_log)
    WHERE ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, app_id,
       count(*) AS n_events,
       coalesce(sum(amount_cents), 0)::BIGINT AS sum_cents
FROM copies
GROUP BY window_start, app_id
