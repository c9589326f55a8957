-- Row count and control total of every stage for June 2024.
-- uses: content_catalog, click_rate_summary, age_report, template_report
SELECT output_name, '2024-06' AS target_month, row_count, CAST(total AS BIGINT) AS total
FROM (
    SELECT 'campaign_base' AS output_name, count(*) AS row_count, NULL AS total FROM campaign_base
    UNION ALL SELECT 'campaign_links', count(*), NULL FROM campaign_links
    UNION ALL SELECT 'resolve_messages', count(*), NULL FROM resolve_messages
    UNION ALL SELECT 'delivery_log', count(*), NULL FROM delivery_log
    UNION ALL SELECT 'content_catalog', count(*), coalesce(sum(popularity), 0) FROM content_catalog
    UNION ALL SELECT 'user_profiles', count(*), NULL FROM user_profiles
    UNION ALL SELECT 'last_clicks', count(*), NULL FROM last_clicks
    UNION ALL SELECT 'message_keys', count(*), NULL FROM message_keys
    UNION ALL SELECT 'best_delivery', count(*), NULL FROM best_delivery
    UNION ALL SELECT 'click_fact', count(*), coalesce(sum(user_clicked), 0) FROM click_fact
    UNION ALL SELECT 'click_rate_summary', count(*), coalesce(sum(user_clicked_count), 0)
        FROM click_rate_summary
    UNION ALL SELECT 'age_report', count(*), coalesce(sum(count_uid), 0) FROM age_report
    UNION ALL SELECT 'template_report', count(*), coalesce(sum(count_uid), 0) FROM template_report
)
