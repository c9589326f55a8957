-- Each user's last click on each campaign link, in local time.
-- uses: campaign_links
SELECT short_url_id, uid,
    CAST(max(visited_at) + INTERVAL 330 MINUTE AS DATE) AS click_date,
    strftime(max(visited_at) + INTERVAL 330 MINUTE, '%H:%M:%S') AS click_time
FROM short_url_visits
WHERE short_url_id IN (SELECT shorturl_id FROM campaign_links)
GROUP BY short_url_id, uid
