-- Each message once per transaction, under the lowest campaign.
-- uses: resolve_messages
SELECT min(campaign_id) AS campaign_id, transaction_id, id AS temp_id
FROM resolve_messages
GROUP BY transaction_id, id
