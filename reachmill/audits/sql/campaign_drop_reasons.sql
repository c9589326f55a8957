-- The first rule that keeps each of June's campaigns out of the reports.
-- uses: report_base
SELECT c.campaign_id,
    CASE
        WHEN (finalised_at >= '2024-01-01' AND finalised_at < '2024-07-01') IS NOT TRUE
            THEN 'outside_window'
        WHEN c.campaign_id NOT IN (SELECT campaign_id FROM campaign_base) THEN 'incomplete'
        WHEN c.campaign_id NOT IN (SELECT campaign_id FROM campaign_links) THEN 'no_link'
        WHEN c.campaign_id NOT IN (SELECT campaign_id FROM resolve_messages) THEN 'no_message'
        WHEN c.campaign_id NOT IN (SELECT campaign_id FROM message_keys)
            THEN 'messages_owned_elsewhere'
        WHEN c.campaign_id NOT IN (SELECT campaign_id FROM click_fact) THEN 'no_receipt'
        WHEN channel_name NOT IN ('sms', 'whatsapp') THEN 'other_channel'
        WHEN c.campaign_id NOT IN (SELECT campaign_id FROM report_base) THEN 'no_dated_content'
        ELSE 'reported'
    END AS outcome,
    (SELECT count(*) FROM click_fact f WHERE f.campaign_id = c.campaign_id) AS fact_rows
FROM described_campaigns c
WHERE strftime(final_datetime, '%Y-%m') = '2024-06'
