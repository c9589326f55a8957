-- Each page's readers and views up to every load in which it was viewed.
WITH views AS (
    SELECT activity_service_type_id, activity_page_id, user_data_id,
        CAST(date_trunc('month', loaded_on) AS DATE) AS load_month
    FROM user_activities
    WHERE user_data_id <> 0
)
SELECT activity_service_type_id, activity_page_id, l.load_month,
    count(DISTINCT user_data_id)
        - count(DISTINCT user_data_id) FILTER (v.load_month < l.load_month) AS new_readers,
    count(DISTINCT user_data_id) AS reach,
    count(*) AS popularity
FROM (SELECT DISTINCT activity_service_type_id, activity_page_id, load_month FROM views) l
JOIN views v USING (activity_service_type_id, activity_page_id)
WHERE v.load_month <= l.load_month
GROUP BY activity_service_type_id, activity_page_id, l.load_month
