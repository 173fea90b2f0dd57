WITH parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside strings.
    SELECT event_id, user_id, ts,
           CASE WHEN json_valid(props) AND NOT regexp_matches(
               regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) THEN props END AS doc
    FROM activity_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), hosts AS (
    SELECT *, lower(regexp_extract(doc ->> '$.page.ref',
        '(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([a-z0-9.-]+)(?::\d*)?(?:[/?#]|$)', 1)) AS host
    FROM parsed
), referrals AS (
    SELECT user_id, ts AS referred_at, arg_max(host, event_id) AS host
    FROM hosts
    WHERE host <> ''
    GROUP BY user_id, ts
), purchases AS (
    SELECT DISTINCT event_id, user_id, ts, coalesce(amount_cents, 0) AS cents
    FROM activity_log
    WHERE translate(trim(event_type, ' '), 'PURCHASE', 'purchase') = 'purchase'
)
SELECT CASE WHEN ts <= referred_at + INTERVAL 7 DAY THEN host END AS site,
       count(*) FILTER (cents >= 0) AS n_purchases,
       count(DISTINCT purchases.user_id) FILTER (cents >= 0) AS n_buyers,
       coalesce(sum(cents) FILTER (cents >= 0), 0)::BIGINT AS sum_cents,
       count(*) FILTER (cents < 0) AS n_refunds,
       coalesce(sum(cents) FILTER (cents < 0), 0)::BIGINT AS refund_cents
FROM purchases
ASOF LEFT JOIN referrals ON purchases.user_id = referrals.user_id AND ts >= referred_at
GROUP BY site
