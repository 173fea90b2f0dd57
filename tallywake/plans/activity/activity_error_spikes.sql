WITH hours AS (
    SELECT app_id, date_trunc('hour', ts)::TIMESTAMP AS window_start,
           count(DISTINCT event_id) AS n_events,
           count(DISTINCT event_id) FILTER (
               translate(trim(event_type, ' '), 'ERO', 'ero') = 'error'
           ) AS n_errors
    FROM activity_log
    WHERE ts IS NOT NULL
    GROUP BY app_id, window_start
)
SELECT this.app_id, this.window_start, this.n_events, this.n_errors,
       sum(earlier.n_errors) / sum(earlier.n_events) * this.n_events AS expected_errors,
       coalesce(this.n_errors >= 5 AND this.n_errors > 2 * expected_errors, false) AS is_spike
FROM hours AS this
LEFT JOIN hours AS earlier
    ON earlier.app_id IS NOT DISTINCT FROM this.app_id
    AND earlier.window_start >= this.window_start - INTERVAL 24 HOUR
    AND earlier.window_start < this.window_start
GROUP BY this.app_id, this.window_start, this.n_events, this.n_errors
