WITH active AS (
    SELECT DISTINCT user_id,
           if(ts BETWEEN received_at - INTERVAL 30 DAY AND received_at, ts, received_at)::DATE AS day
    FROM activity_log
    WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id
), sizes AS (
    SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date
)
SELECT cohort_date,
       (day - cohort_date)::INTEGER AS days_later,
       count(*) AS n_users,
       count(*) / cohort_size AS share_of_cohort
FROM active
JOIN cohorts USING (user_id)
JOIN sizes USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_size
