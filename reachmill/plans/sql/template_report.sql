-- June's engagement by content, channel and template text.
-- uses: report_base
SELECT service_name, campaign_content_id, channel_name, template_content,
    count(*) AS count_uid,
    count(DISTINCT uid) AS distinct_uid,
    CAST(sum(user_clicked) AS BIGINT) AS count_user_clicked,
    count(DISTINCT campaign_id) AS unique_campaign_id,
    '01-06-2024' AS report_date
FROM report_base
GROUP BY ALL
