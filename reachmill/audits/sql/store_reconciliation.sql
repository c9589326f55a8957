-- Each day's messages by their best status in either store.
WITH ranked AS (
    SELECT *,
        CASE status WHEN 4 THEN 1 WHEN 2 THEN 2 WHEN 1 THEN 3 WHEN 3 THEN 4 ELSE 5 END AS place
    FROM notification_logs
    WHERE temp_id IS NOT NULL AND status IS NOT NULL AND store IN ('primary', 'fallback')
), best AS (
    SELECT CAST(min(logged_at) AS DATE) AS log_date,
        coalesce(min(place) FILTER (store = 'primary'), 6) AS in_primary,
        coalesce(min(place) FILTER (store = 'fallback'), 6) AS in_fallback,
        ['Seen', 'Delivered', 'Sent', 'Rejected', 'other', 'absent'] AS labels
    FROM ranked
    GROUP BY temp_id
)
SELECT log_date, labels[in_primary] AS primary_status, labels[in_fallback] AS fallback_status,
    count(*) AS messages, in_fallback < in_primary AS fallback_better
FROM best
GROUP BY ALL
