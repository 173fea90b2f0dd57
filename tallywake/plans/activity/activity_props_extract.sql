WITH parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside strings.
    SELECT event_id, props,
           CASE WHEN json_valid(props) AND NOT regexp_matches(
               regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) THEN props END AS doc
    FROM (SELECT DISTINCT event_id, props FROM activity_log)
)
SELECT event_id,
       CASE WHEN props IS NULL THEN 'missing'
            WHEN json_type(doc) = 'OBJECT' THEN 'ok'
            ELSE 'malformed' END AS props_status,
       CASE WHEN json_type(doc, '$.page.path') = 'VARCHAR'
            THEN doc ->> '$.page.path' END AS page_path,
       CASE WHEN json_type(doc, '$.device.os') = 'VARCHAR'
            THEN doc ->> '$.device.os' END AS device_os,
       CASE WHEN json_type(doc, '$.load_ms') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.load_ms' AS BIGINT) END AS load_ms,
       CASE WHEN json_type(doc, '$.error.code') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.error.code' AS BIGINT) END AS error_code,
       CASE WHEN json_type(doc, '$.cart') = 'ARRAY'
            THEN json_array_length(doc, '$.cart')::INTEGER END AS cart_size
FROM parsed
