-- One row per link row, listing and owned message of a campaign.
-- uses: campaign_links, transaction_ids, message_keys, best_delivery, last_clicks
SELECT l.* EXCLUDE (transaction_id, service_code, page_id, created_at),
    k.temp_id, b.status, b.uid, b.channel, k.transaction_id, c.click_date, c.click_time,
    CAST(c.click_date IS NOT NULL AS BIGINT) AS user_clicked
FROM campaign_links l
JOIN transaction_ids t ON t.campaign_id = l.campaign_id
JOIN message_keys k ON k.campaign_id = t.campaign_id AND k.transaction_id = t.transaction_id
JOIN best_delivery b ON b.temp_id = k.temp_id
LEFT JOIN last_clicks c ON c.short_url_id = l.shorturl_id AND c.uid = b.uid
