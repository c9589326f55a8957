-- The delays from send to first click, per campaign.
-- uses: click_attribution
SELECT campaign_id,
    count(*) AS clicked_messages,
    count(*) FILTER (delay <= 3600) AS within_hour,
    count(*) FILTER (delay <= 86400) AS within_day,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds,
    avg(delay) AS mean_seconds
FROM (
    SELECT campaign_id, min(delay_seconds) AS delay
    FROM click_attribution
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id, temp_id
)
GROUP BY campaign_id
