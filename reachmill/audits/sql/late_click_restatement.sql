-- June's rows and clicks per item, at the scheduled run and with all data.
-- uses: click_fact_at_run_date, report_base, dated_content
WITH versions AS (
    SELECT service_name, campaign_content_id, user_clicked, false AS latest
    FROM click_fact_at_run_date
    JOIN dated_content USING (service_name, campaign_content_id)
    WHERE strftime(final_datetime, '%Y-%m') = '2024-06' AND channel_name IN ('sms', 'whatsapp')
        AND service_name <> 'SPQs'
    UNION ALL
    SELECT service_name, campaign_content_id, user_clicked, true FROM report_base
)
SELECT service_name, campaign_content_id,
    count(*) FILTER (NOT latest) AS rows_then,
    count(*) FILTER (latest) AS rows_now,
    count(*) FILTER (NOT latest AND user_clicked = 1) AS clicks_then,
    count(*) FILTER (latest AND user_clicked = 1) AS clicks_now,
    rows_then <> rows_now OR clicks_then <> clicks_now AS restated
FROM versions
GROUP BY service_name, campaign_content_id
