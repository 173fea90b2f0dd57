WITH parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside strings.
    SELECT *,
           CASE WHEN json_valid(props) AND NOT regexp_matches(
               regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) THEN props END AS doc
    FROM activity_log
)
SELECT received_at::DATE AS received_on,
       count(DISTINCT event_id) AS n_events,
       count(*) - count(DISTINCT event_id) AS n_copies,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS n_no_user,
       count(DISTINCT event_id) FILTER (ts IS NULL) AS n_no_time,
       count(DISTINCT event_id) FILTER (
           props IS NOT NULL AND json_type(doc) IS DISTINCT FROM 'OBJECT'
       ) AS n_malformed_props,
       count(DISTINCT event_id) FILTER (apps.app_id IS NULL) AS n_unknown_app
FROM parsed
LEFT JOIN apps ON apps.app_id = parsed.app_id
GROUP BY received_on
