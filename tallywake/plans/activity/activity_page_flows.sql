WITH parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside strings.
    SELECT DISTINCT event_id, user_id, ts,
           CASE WHEN json_valid(props) AND NOT regexp_matches(
               regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) THEN props END AS doc
    FROM activity_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
        AND translate(trim(event_type, ' '), 'VIEW', 'view') = 'view'
), views AS (
    SELECT event_id, user_id, ts,
           CASE WHEN json_type(doc, '$.page.path') = 'VARCHAR'
                THEN nullif(doc ->> '$.page.path', '') END AS path
    FROM parsed
), moves AS (
    SELECT user_id, path AS to_path, lag(path) OVER in_order AS previous,
           coalesce(ts > lag(ts) OVER in_order + INTERVAL 30 MINUTE, true) AS is_landing
    FROM views
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT is_landing, if(is_landing, NULL, previous) AS from_path, to_path,
       count(*) AS n_views, count(DISTINCT user_id) AS n_users
FROM moves
GROUP BY ALL
