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
), bought AS MATERIALIZED (
    SELECT DISTINCT event_id, item ->> '$.sku' AS sku
    FROM elements
    WHERE json_type(item, '$.sku') = 'VARCHAR'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS n FROM bought
)
SELECT a.sku,
       (row_number() OVER (PARTITION BY a.sku ORDER BY count(*) DESC, b.sku))::INTEGER AS pair_rank,
       b.sku AS other_sku,
       count(*) AS n_together,
       count(*) / a.n AS confidence,
       count(*) / a.n * (SELECT count(DISTINCT event_id) FROM bought) / b.n AS lift
FROM counted a JOIN counted b ON a.event_id = b.event_id AND a.sku <> b.sku
GROUP BY a.sku, a.n, b.sku, b.n
QUALIFY pair_rank <= 10
