-- Distinct visits and known visitors per campaign and local hour.
-- uses: campaign_links
SELECT campaign_id, date_trunc('hour', visited_at + INTERVAL 330 MINUTE) AS hour_start,
    count(*) AS visits, count(DISTINCT uid) FILTER (uid <> 0) AS visitors
FROM (SELECT DISTINCT short_url_id, uid, visited_at FROM short_url_visits)
JOIN (SELECT DISTINCT campaign_id, shorturl_id FROM campaign_links) ON shorturl_id = short_url_id
WHERE visited_at IS NOT NULL
GROUP BY ALL
