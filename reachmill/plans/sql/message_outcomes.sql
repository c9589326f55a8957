-- The click fact reduced to one row per campaign and message.
-- uses: click_fact
SELECT campaign_id, temp_id, uid, final_datetime AS sent_at, channel_name, service_name,
    campaign_content_id, status, count(DISTINCT shorturl_id) AS links, max(user_clicked) AS clicked
FROM click_fact
GROUP BY ALL
