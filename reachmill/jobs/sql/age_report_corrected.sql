-- June's age report with SPQs and January included, and test suffixes taken literally.
-- uses: described_campaigns, described_links, transaction_ids, stored_messages, best_receipts
-- uses: dated_content, audience
WITH covered AS (
    SELECT * EXCLUDE (transaction_id)
    FROM described_campaigns
    WHERE finalised_at >= '2024-01-01' AND finalised_at < '2024-07-01'
        AND month(final_datetime) <= 6
        AND campaign_utmsource IS NOT NULL AND transaction_id IS NOT NULL
), owned AS (
    SELECT min(campaign_id) AS campaign_id, transaction_id, id AS temp_id
    FROM covered
    JOIN transaction_ids USING (campaign_id)
    JOIN stored_messages USING (transaction_id)
    GROUP BY transaction_id, id
), fact AS (
    SELECT campaign_id, service_name, campaign_content_id, speciality, uid,
        date_diff('month', publication_date, final_datetime) AS age,
        EXISTS (
            SELECT 1 FROM short_url_visits v
            WHERE v.short_url_id = l.shorturl_id AND v.uid = r.uid AND v.visited_at IS NOT NULL
        ) AS clicked
    FROM covered
    JOIN described_links l USING (campaign_utmsource)
    JOIN transaction_ids USING (campaign_id)
    JOIN owned USING (campaign_id, transaction_id)
    JOIN best_receipts r USING (temp_id)
    JOIN dated_content USING (service_name, campaign_content_id)
    JOIN audience USING (uid)
    WHERE NOT regexp_matches(lower(l.campaign), '_(self|ab)$')
        AND strftime(final_datetime, '%Y-%m') = '2024-06'
        AND channel_name IN ('sms', 'whatsapp') AND speciality IS NOT NULL
)
SELECT service_name, campaign_content_id, speciality,
    CASE WHEN age <= 1 THEN '1' WHEN age = 2 THEN '2' WHEN age = 3 THEN '3' ELSE '3+' END
        AS month_diff,
    count(*) AS count_uid,
    count(DISTINCT uid) AS distinct_uid,
    count(*) FILTER (clicked) AS count_user_clicked,
    count(DISTINCT campaign_id) AS unique_campaign_id,
    '01-06-2024' AS report_date
FROM fact
GROUP BY ALL
