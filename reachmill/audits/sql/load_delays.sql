-- Each event table's rows by the days from happening to being loaded.
WITH delays(source_table, days_late) AS (
    SELECT 'notification_logs', loaded_on - CAST(logged_at AS DATE) FROM notification_logs
    UNION ALL
    SELECT 'short_url_visits', loaded_on - CAST(visited_at + INTERVAL 330 MINUTE AS DATE)
    FROM short_url_visits
    UNION ALL
    SELECT 'user_activities', loaded_on - CAST(occurred_at AS DATE) FROM user_activities
)
SELECT source_table, CAST(days_late AS INTEGER) AS days_late, count(*) AS row_count, share_loaded
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY source_table ORDER BY days_late) AS share_loaded
    FROM delays
    WHERE days_late IS NOT NULL
)
GROUP BY ALL
