-- The messages of every transaction that a covered campaign lists.
-- uses: campaign_base, transaction_ids, stored_messages
SELECT t.campaign_id, t.transaction_id, m.id, m.created_at
FROM transaction_ids t
JOIN stored_messages m ON m.transaction_id = t.transaction_id
WHERE t.campaign_id IN (SELECT campaign_id FROM campaign_base)
