WITH purchases AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside strings.
    SELECT DISTINCT event_id,
           CASE WHEN json_valid(props) AND NOT regexp_matches(
               regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) THEN props END AS doc
    FROM activity_log
    WHERE translate(trim(event_type, ' '), 'PURCHASE', 'purchase') = 'purchase'
), elements AS (
    SELECT event_id, unnest(json_extract(doc, '$.cart[*]')) AS item
    FROM purchases
    WHERE json_type(doc, '$.cart') = 'ARRAY'
), entries AS (
    SELECT event_id,
           CASE WHEN json_type(item, '$.sku') = 'VARCHAR' THEN item ->> '$.sku' END AS sku,
           CASE WHEN json_type(item, '$.qty') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.qty' AS BIGINT) END AS qty,
           CASE WHEN json_type(item, '$.price_cents') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.price_cents' AS BIGINT) END AS price_cents
    FROM elements
)
SELECT sku,
       count(*) AS n_entries,
       count(DISTINCT event_id) AS n_purchases,
       TRY_CAST(sum(qty) AS BIGINT) AS units,
       TRY_CAST(sum(qty::HUGEINT * price_cents) AS BIGINT) AS revenue_cents
FROM entries
WHERE sku IS NOT NULL AND qty IS NOT NULL AND price_cents IS NOT NULL
GROUP BY sku
