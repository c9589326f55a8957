-- Recipients' reads of the promoted item in the weeks around the send.
-- uses: message_outcomes, content_types, item_reads
WITH recipients AS (
    SELECT DISTINCT campaign_id, uid, sent_at, i.content_type, i.content_id
    FROM message_outcomes
    JOIN content_types t USING (service_name)
    JOIN content_items i ON i.content_type = t.content_type AND i.content_id = campaign_content_id
    WHERE campaign_content_id <> 0
), paired AS (
    SELECT campaign_id, uid,
        occurred_at >= sent_at - INTERVAL 168 HOUR AND occurred_at < sent_at AS earlier,
        occurred_at >= sent_at AND occurred_at < sent_at + INTERVAL 168 HOUR AS later
    FROM recipients
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (loaded_on) FROM item_reads)
        USING (content_type, content_id, uid)
)
SELECT campaign_id,
    count(DISTINCT uid) FILTER (uid <> 0) AS recipients,
    count(*) FILTER (earlier) AS reads_before,
    count(*) FILTER (later) AS reads_after,
    count(DISTINCT uid) FILTER (earlier) AS readers_before,
    count(DISTINCT uid) FILTER (later) AS readers_after
FROM paired
GROUP BY campaign_id
