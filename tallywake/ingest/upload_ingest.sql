WITH parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside strings.
    SELECT line_id, received_at,
           CASE WHEN json_valid(raw_line) AND NOT regexp_matches(
               regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) THEN raw_line END AS doc
    FROM upload_lines
), typed AS (
    SELECT line_id, received_at,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(doc, '$.event_id') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.event_id' AS BIGINT) END AS event_id,
           CASE WHEN (doc ->> '$.ts') NOT LIKE '0000%' AND regexp_full_match(
                    doc ->> '$.ts',
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                    || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
                ) THEN make_timestamp(epoch_us(TRY_CAST(doc ->> '$.ts' AS TIMESTAMPTZ))) END AS ts,
           CASE WHEN json_type(doc, '$.user_id') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.user_id' AS BIGINT) END AS user_id,
           CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR'
                THEN doc ->> '$.event_type' END AS event_type,
           CASE WHEN json_type(doc, '$.amount_cents') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.amount_cents' AS BIGINT) END AS amount_cents
    FROM parsed
)
SELECT line_id,
       if(row_number() OVER newest_first = 1, 'loaded', 'superseded') AS status,
       event_id, ts, user_id, event_type, amount_cents
FROM typed
WHERE event_id IS NOT NULL AND ts IS NOT NULL
WINDOW newest_first AS (PARTITION BY event_id ORDER BY received_at DESC, line_id DESC)
UNION ALL
SELECT line_id,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN event_id IS NULL THEN 'bad_id'
            ELSE 'bad_time' END,
       NULL, NULL, NULL, NULL, NULL
FROM typed
WHERE event_id IS NULL OR ts IS NULL
