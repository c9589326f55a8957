-- Each transaction's dated messages, with the fallback's where the primary store falls short.
SELECT m.transaction_id, m.id, m.created_at
FROM notification_temp m
LEFT JOIN (
    SELECT transaction_id, count(*) - count(created_at) AS undated
    FROM notification_temp
    WHERE store = 'primary'
    GROUP BY transaction_id
) p ON p.transaction_id = m.transaction_id
WHERE m.created_at IS NOT NULL
    AND (m.store = 'primary' OR m.store = 'fallback' AND (p.undated IS NULL OR p.undated > 0))
