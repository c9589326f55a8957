-- Active users by the month in which they were first seen.
WITH views AS (
    SELECT user_data_id, occurred_at,
        CAST(date_trunc('month', min(occurred_at) OVER (PARTITION BY user_data_id)) AS DATE)
            AS cohort_month
    FROM user_activities
    WHERE occurred_at IS NOT NULL AND user_data_id <> 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_data_id) AS cohort_size FROM views GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, occurred_at) AS INTEGER) AS months_later,
    cohort_size, count(DISTINCT user_data_id) AS active_users,
    active_users / cohort_size AS retention
FROM views
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
