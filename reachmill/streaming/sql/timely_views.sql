-- The distinct, complete views of known users that were loaded within seven days.
SELECT DISTINCT user_data_id AS uid, occurred_at, activity_service_type_id, activity_page_id
FROM user_activities
WHERE user_data_id <> 0 AND activity_service_type_id IS NOT NULL AND activity_page_id IS NOT NULL
    AND loaded_on - CAST(occurred_at AS DATE) BETWEEN 0 AND 7
