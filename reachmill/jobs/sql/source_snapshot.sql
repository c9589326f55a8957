-- The rows of each source table that the run for June 2024 needs.
-- uses: campaign_links, transaction_ids
WITH messages AS (
    SELECT id
    FROM notification_temp
    WHERE transaction_id IN (
        SELECT t.transaction_id FROM transaction_ids t JOIN campaign_base USING (campaign_id)
    )
)
SELECT 'notification_temp' AS source_table, count(*) AS row_count FROM messages
UNION ALL SELECT 'notification_logs', count(*) FROM notification_logs
    WHERE temp_id IN (SELECT id FROM messages)
UNION ALL SELECT 'short_url_visits', count(*) FROM short_url_visits
    WHERE short_url_id IN (SELECT shorturl_id FROM campaign_links)
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'lookups', count(*) FROM lookups
UNION ALL SELECT 'shortlink_dictionaries', count(*) FROM shortlink_dictionaries
UNION ALL SELECT 'shortlink_short_urls', count(*) FROM shortlink_short_urls
UNION ALL SELECT 'user_data_index', count(*) FROM user_data_index
UNION ALL SELECT 'user_master', count(*) FROM user_master
UNION ALL SELECT 'content_items', count(*) FROM content_items
UNION ALL SELECT 'content_terms', count(*) FROM content_terms
UNION ALL SELECT 'user_activities', count(*) FROM user_activities
