-- Every resolved message with each of its receipts.
-- uses: resolve_messages, stored_receipts
SELECT m.*, r.temp_id, r.status, r.uid, r.channel
FROM resolve_messages m
JOIN stored_receipts r ON r.temp_id = m.id
