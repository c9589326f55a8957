-- Null and dangling values of each foreign key.
WITH pairs(child, parent) AS (
    VALUES ('notification_logs.temp_id', 'message'), ('notification_logs.uid', 'profile'),
        ('short_url_visits.uid', 'profile'), ('user_activities.user_data_id', 'profile'),
        ('short_url_visits.short_url_id', 'link'), ('shortlink_dictionaries.url_key', 'url_key'),
        ('user_data_index.uid', 'account')
), children(child, value) AS (
    SELECT 'shortlink_dictionaries.url_key', url_key FROM shortlink_dictionaries
    UNION ALL SELECT 'notification_logs.temp_id', temp_id::VARCHAR FROM notification_logs
    UNION ALL SELECT 'notification_logs.uid', uid::VARCHAR FROM notification_logs
    UNION ALL SELECT 'short_url_visits.uid', uid::VARCHAR FROM short_url_visits
    UNION ALL SELECT 'user_activities.user_data_id', user_data_id::VARCHAR FROM user_activities
    UNION ALL SELECT 'short_url_visits.short_url_id', short_url_id::VARCHAR FROM short_url_visits
    UNION ALL SELECT 'user_data_index.uid', uid::VARCHAR FROM user_data_index
), parents(parent, value) AS (
    SELECT 'url_key', url_key FROM shortlink_short_urls
    UNION SELECT 'message', id::VARCHAR FROM notification_temp
    UNION SELECT 'profile', uid::VARCHAR FROM user_data_index
    UNION SELECT 'link', id::VARCHAR FROM shortlink_short_urls
    UNION SELECT 'account', user_master_id::VARCHAR FROM user_master
)
SELECT pairs.child,
    count(c.child) AS total_rows,
    count(c.child) - count(c.value) AS null_rows,
    count(c.value) FILTER (p.value IS NULL) AS orphan_rows,
    count(DISTINCT c.value) FILTER (p.value IS NULL) AS orphan_keys
FROM pairs
LEFT JOIN children c ON c.child = pairs.child
LEFT JOIN parents p ON p.parent = pairs.parent AND p.value = c.value
GROUP BY pairs.child
