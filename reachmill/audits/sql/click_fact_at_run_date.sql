-- The click fact from the receipts and visits that were loaded before 2 July 2024.
-- uses: campaign_links, transaction_ids, message_keys, decoded_receipts
WITH loaded AS (
    SELECT *, bool_or(store = 'primary') OVER (PARTITION BY temp_id) AS has_primary
    FROM decoded_receipts
    WHERE loaded_on < '2024-07-02'
), best AS (
    SELECT temp_id, uid
    FROM loaded
    WHERE store = if(has_primary, 'primary', 'fallback')
        AND status IS NOT NULL AND uid IS NOT NULL AND channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY temp_id ORDER BY priority DESC, uid) = 1
)
SELECT l.campaign_id, l.service_name, l.campaign_content_id, l.channel_name, l.final_datetime,
    k.temp_id,
    CAST(EXISTS (
        SELECT 1 FROM short_url_visits v
        WHERE v.short_url_id = l.shorturl_id AND v.uid = b.uid AND v.visited_at IS NOT NULL
            AND v.loaded_on < '2024-07-02'
    ) AS BIGINT) AS user_clicked
FROM campaign_links l
JOIN transaction_ids t ON t.campaign_id = l.campaign_id
JOIN message_keys k ON k.campaign_id = t.campaign_id AND k.transaction_id = t.transaction_id
JOIN best b ON b.temp_id = k.temp_id
