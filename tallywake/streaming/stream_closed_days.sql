SELECT ts::DATE::TIMESTAMP AS window_start,
       (ts::DATE + 1)::TIMESTAMP AS window_end,
       event_type,
       count(*) AS n_events,
       sum(value) AS sum_value
FROM events
WHERE (ts::DATE + 1)::TIMESTAMP <= (SELECT max(ts) - INTERVAL 1 HOUR FROM events)
GROUP BY window_start, window_end, event_type
