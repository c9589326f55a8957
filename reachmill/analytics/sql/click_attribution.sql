-- Each recipient's visit with the latest message that sent the link in the week before.
-- uses: click_fact
WITH visits AS (
    SELECT DISTINCT short_url_id, uid, visited_at + INTERVAL 330 MINUTE AS clicked_at
    FROM short_url_visits v
    WHERE uid <> 0 AND visited_at IS NOT NULL AND EXISTS (
        SELECT 1 FROM click_fact f WHERE f.shorturl_id = v.short_url_id AND f.uid = v.uid
    )
)
SELECT v.*, f.campaign_id, f.temp_id, f.channel_name,
    date_diff('microsecond', f.final_datetime, v.clicked_at) // 1000000 AS delay_seconds
FROM visits v
LEFT JOIN click_fact f ON f.shorturl_id = v.short_url_id AND f.uid = v.uid
    AND f.status <> 'Rejected'
    AND f.final_datetime BETWEEN v.clicked_at - INTERVAL 168 HOUR AND v.clicked_at
QUALIFY row_number() OVER (
    PARTITION BY v.short_url_id, v.uid, v.clicked_at
    ORDER BY f.final_datetime DESC, f.campaign_id, f.temp_id
) = 1
