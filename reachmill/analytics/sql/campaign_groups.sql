-- Each campaign's recipients and held-back users, and whether they read its item within a week.
-- uses: message_outcomes, content_types, item_reads
WITH sent AS (
    SELECT DISTINCT campaign_id, uid, sent_at, content_type, content_id
    FROM message_outcomes
    JOIN content_types USING (service_name)
    JOIN content_items USING (content_type)
    WHERE content_id = campaign_content_id AND content_id <> 0 AND uid <> 0
), arms AS (
    SELECT *, 1 AS treated FROM sent
    UNION
    SELECT campaign_id, h.uid, sent_at, content_type, content_id, 0
    FROM campaign_holdouts h
    ANTI JOIN sent USING (campaign_id, uid)
    JOIN (SELECT DISTINCT * EXCLUDE (uid) FROM sent) USING (campaign_id)
    WHERE h.uid <> 0
)
SELECT campaign_id, uid, sent_at, CAST(treated AS BIGINT) AS treated, CAST(EXISTS (
    SELECT 1 FROM item_reads r
    WHERE (r.uid, r.content_type, r.content_id) = (a.uid, a.content_type, a.content_id)
        AND occurred_at >= sent_at AND occurred_at < sent_at + INTERVAL 7 DAY
) AS BIGINT) AS has_read
FROM arms a
