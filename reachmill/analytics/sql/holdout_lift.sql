-- Readers of a campaign's item in the week after the send, among recipients and held-back users.
-- uses: campaign_groups
SELECT campaign_id,
    count(*) FILTER (treated = 1) AS recipients,
    count(*) FILTER (treated = 1 AND has_read = 1) AS recipient_readers,
    count(*) FILTER (treated = 0) AS controls,
    count(*) FILTER (treated = 0 AND has_read = 1) AS control_readers,
    recipient_readers / recipients - control_readers / controls AS lift
FROM campaign_groups
GROUP BY campaign_id
HAVING controls > 0
