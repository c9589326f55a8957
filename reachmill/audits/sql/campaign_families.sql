-- Campaigns connected through shared transactions or UTM sources.
-- uses: transaction_ids, described_campaigns
WITH RECURSIVE ties AS (
    SELECT a.campaign_id AS one, b.campaign_id AS other
    FROM transaction_ids a JOIN transaction_ids b USING (transaction_id)
    UNION
    SELECT a.campaign_id, b.campaign_id
    FROM described_campaigns a JOIN described_campaigns b USING (campaign_utmsource)
    WHERE campaign_utmsource <> ''
), reached(campaign_id, relative) AS (
    SELECT id, id FROM campaigns
    UNION
    SELECT r.campaign_id, t.other FROM reached r JOIN ties t ON t.one = r.relative
)
SELECT campaign_id, min(relative) AS family_id, count(*) AS family_size
FROM reached
GROUP BY campaign_id
