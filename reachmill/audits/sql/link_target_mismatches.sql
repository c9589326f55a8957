-- Campaigns with links that do not lead to their content.
-- uses: campaign_links
WITH pairs AS (
    SELECT campaign_id, campaign_content_id, bool_and(page_id <> campaign_content_id) AS stray,
        (SELECT count(*) FROM short_url_visits WHERE short_url_id = shorturl_id) AS hits
    FROM campaign_links
    WHERE campaign_content_id <> 0
    GROUP BY campaign_id, campaign_content_id, shorturl_id
)
SELECT campaign_id, campaign_content_id, count(*) AS links, count(*) FILTER (stray) AS stray_links,
    CAST(sum(hits) AS BIGINT) AS visits, CAST(sum(hits) FILTER (stray) AS BIGINT) AS stray_visits
FROM pairs
GROUP BY campaign_id, campaign_content_id
HAVING stray_links > 0
