-- The best stored receipt of every message, whether or not a campaign lists it.
-- uses: stored_receipts
SELECT temp_id, status, uid, channel, store
FROM stored_receipts
QUALIFY row_number() OVER (PARTITION BY temp_id ORDER BY priority DESC, uid, channel, status) = 1
