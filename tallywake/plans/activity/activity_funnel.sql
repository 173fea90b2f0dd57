WITH actions AS (
    SELECT app_id, user_id, ts,
           translate(trim(event_type, ' '), 'ACEHIKLPRSUVW', 'acehiklprsuvw') AS kind
    FROM activity_log
    WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
), clicks AS (
    -- The tightest attempt around a click runs from the last view to the next purchase.
    SELECT app_id, user_id, ts,
           max(ts) FILTER (kind = 'view')
               OVER (PARTITION BY app_id, user_id ORDER BY ts) AS viewed_at,
           min(ts) FILTER (kind = 'purchase')
               OVER (PARTITION BY app_id, user_id ORDER BY ts DESC) AS bought_at
    FROM actions
    QUALIFY kind = 'click'
), totals AS (
    SELECT app_id,
           count(DISTINCT user_id) AS n_viewed,
           count(DISTINCT user_id) FILTER (ts <= viewed_at + INTERVAL 1 DAY) AS n_clicked,
           count(DISTINCT user_id) FILTER (bought_at <= viewed_at + INTERVAL 1 DAY) AS n_bought
    FROM (SELECT DISTINCT app_id, user_id FROM actions WHERE kind = 'view')
    LEFT JOIN clicks USING (app_id, user_id)
    GROUP BY app_id
)
SELECT app_id,
       unnest([1, 2, 3]) AS step,
       unnest(['view', 'click', 'purchase']) AS event_kind,
       unnest([n_viewed, n_clicked, n_bought]) AS n_users,
       unnest([n_viewed, n_clicked, n_bought]) / n_viewed AS share_of_entrants
FROM totals
