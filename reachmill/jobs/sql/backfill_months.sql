-- The age reports of January to June 2024, each from its own campaign window.
-- uses: described_campaigns, described_links, transaction_ids, stored_messages, best_receipts
-- uses: dated_content, audience
WITH covered AS (
    SELECT c.* EXCLUDE (transaction_id), target
    FROM described_campaigns c, range(1, 7) AS months(target)
    WHERE year(finalised_at) = 2024 AND month(finalised_at) <= target
        AND month(final_datetime) BETWEEN least(target, 2) AND target
        AND campaign_utmsource IS NOT NULL AND c.transaction_id IS NOT NULL
), owned AS (
    SELECT target, min(campaign_id) AS campaign_id, transaction_id, id AS temp_id
    FROM covered
    JOIN transaction_ids USING (campaign_id)
    JOIN stored_messages USING (transaction_id)
    GROUP BY target, transaction_id, id
), fact AS (
    SELECT target, campaign_id, service_name, campaign_content_id, speciality, uid,
        date_diff('month', publication_date, final_datetime) AS age,
        EXISTS (
            SELECT 1 FROM short_url_visits v
            WHERE v.short_url_id = l.shorturl_id AND v.uid = r.uid AND v.visited_at IS NOT NULL
        ) AS clicked
    FROM covered
    JOIN described_links l USING (campaign_utmsource)
    JOIN transaction_ids USING (campaign_id)
    JOIN owned USING (target, campaign_id, transaction_id)
    JOIN best_receipts r USING (temp_id)
    JOIN dated_content USING (service_name, campaign_content_id)
    JOIN audience USING (uid)
    WHERE NOT regexp_matches(lower(l.campaign), '(?s).(self|ab)$')
        AND year(final_datetime) = 2024 AND month(final_datetime) = target
        AND channel_name IN ('sms', 'whatsapp') AND service_name <> 'SPQs'
        AND speciality IS NOT NULL
)
SELECT service_name, campaign_content_id, speciality,
    CASE WHEN age <= 1 THEN '1' WHEN age = 2 THEN '2' WHEN age = 3 THEN '3' ELSE '3+' END
        AS month_diff,
    count(*) AS count_uid,
    count(DISTINCT uid) AS distinct_uid,
    count(*) FILTER (clicked) AS count_user_clicked,
    count(DISTINCT campaign_id) AS unique_campaign_id,
    printf('01-%02d-2024', target) AS report_date
FROM fact
GROUP BY ALL
