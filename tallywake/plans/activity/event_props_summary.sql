WITH parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside strings.
    SELECT event_type,
           CASE WHEN json_valid(props) AND NOT regexp_matches(
               regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) THEN props END AS doc
    FROM events
), typed AS (
    SELECT event_type,
           if(json_type(doc, '$.k') LIKE '%BIGINT', TRY_CAST(doc ->> '$.k' AS BIGINT), NULL) AS k
    FROM parsed
)
SELECT event_type, count(*) AS n_events, count(k) AS n_with_k,
       min(k) AS min_k, max(k) AS max_k, avg(k) AS avg_k
FROM typed
GROUP BY event_type
