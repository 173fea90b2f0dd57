SELECT date_trunc('hour', ts)::TIMESTAMP AS window_start,
       date_trunc('hour', ts)::TIMESTAMP + INTERVAL 1 HOUR AS window_end,
       coalesce(nullif(lower(trim(event_type, ' ')), ''), 'unknown') AS event_kind,
       count(*) AS n_events,
       count(DISTINCT user_id) AS n_users,
       coalesce(sum(amount_cents), 0)::BIGINT AS sum_cents
FROM (SELECT DISTINCT event_id, user_id, event_type, ts, amount_cents FROM activity_log)
WHERE ts IS NOT NULL
GROUP BY window_start, window_end, event_kind
