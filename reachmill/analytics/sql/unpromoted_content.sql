-- June's well-read items that no campaign has sent since March.
-- uses: item_reads, described_campaigns, content_types
WITH items AS (
    SELECT content_type, content_id, count(DISTINCT uid) AS readers,
        median(count(DISTINCT uid)) OVER (PARTITION BY content_type) AS type_median
    FROM item_reads
    WHERE strftime(occurred_at, '%Y-%m') = '2024-06'
    GROUP BY content_type, content_id
), promotions AS (
    SELECT content_type, campaign_content_id AS content_id, max(final_datetime) AS last_promoted_at
    FROM described_campaigns
    JOIN content_types USING (service_name)
    WHERE campaign_content_id <> 0 AND final_datetime < '2024-07-01'
    GROUP BY ALL
)
SELECT *
FROM items
LEFT JOIN promotions USING (content_type, content_id)
WHERE readers > type_median AND (last_promoted_at IS NULL OR last_promoted_at < '2024-04-01')
