-- Distinct users of each activity type over 1, 7 and 30 days.
WITH days AS (
    SELECT DISTINCT activity_service_type_id, user_data_id, CAST(occurred_at AS DATE) AS active_on
    FROM user_activities
    WHERE user_data_id <> 0
)
SELECT activity_service_type_id, activity_date,
    count(DISTINCT user_data_id) FILTER (active_on = activity_date) AS users_1d,
    count(DISTINCT user_data_id) FILTER (active_on > activity_date - 7) AS users_7d,
    count(DISTINCT user_data_id) AS users_30d,
    users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT activity_service_type_id, active_on AS activity_date FROM days)
JOIN days USING (activity_service_type_id)
WHERE active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_service_type_id, activity_date
