-- Each message's complete receipts, from the fallback store only if the primary has no row.
-- uses: decoded_receipts
SELECT *
FROM decoded_receipts r
WHERE temp_id IS NOT NULL AND status IS NOT NULL AND uid IS NOT NULL AND channel IS NOT NULL
    AND (store = 'primary' OR store = 'fallback' AND NOT EXISTS (
        SELECT 1 FROM notification_logs p WHERE p.store = 'primary' AND p.temp_id = r.temp_id
    ))
