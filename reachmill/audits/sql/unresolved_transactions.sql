-- The listed transactions that the primary store does not settle.
-- uses: campaign_base, transaction_ids
WITH listed AS (
    SELECT transaction_id, count(DISTINCT campaign_id) AS campaigns
    FROM transaction_ids
    WHERE transaction_id IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM campaign_base)
    GROUP BY transaction_id
)
SELECT transaction_id,
    CASE
        WHEN count(*) FILTER (store = 'primary') = 0 THEN 'absent'
        WHEN count(*) FILTER (store = 'primary' AND created_at IS NULL) > 0 THEN 'incomplete'
    END AS reason,
    listed.campaigns,
    count(DISTINCT id) FILTER (store = 'primary' AND created_at IS NOT NULL) AS primary_messages,
    count(DISTINCT id) FILTER (store IN ('primary', 'fallback') AND created_at IS NOT NULL)
        - primary_messages AS recovered_messages
FROM listed
LEFT JOIN notification_temp USING (transaction_id)
GROUP BY transaction_id, listed.campaigns
HAVING reason IS NOT NULL
