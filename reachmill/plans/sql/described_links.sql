-- The fully described links made since 2024 began, test links included.
SELECT d.campaign, regexp_replace(d.campaign, '_final$', '') AS campaign_utmsource,
    u.id AS shorturl_id, d.url_key, d.service_code, d.page_id, d.user_name, u.created_at
FROM shortlink_dictionaries d
JOIN shortlink_short_urls u ON u.url_key = d.url_key
WHERE d.created_at >= '2024-01-01' AND d.service_code IS NOT NULL AND d.page_id IS NOT NULL
    AND d.user_name IS NOT NULL AND d.campaign IS NOT NULL AND u.created_at IS NOT NULL
