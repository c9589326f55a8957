-- Each store's receipts per hour.
SELECT date_trunc('hour', logged_at) AS hour_start,
    count(*) FILTER (store = 'primary') AS primary_receipts,
    count(*) FILTER (store = 'fallback') AS fallback_receipts,
    primary_receipts = 0 AND fallback_receipts >= 5 AS outage
FROM notification_logs
WHERE logged_at IS NOT NULL
GROUP BY hour_start
