-- What reading the three deliverables of June 2024 back must find.
-- uses: age_report, template_report, content_catalog
SELECT deliverable, 'June 2024' AS month_label, compressed, row_count,
    CAST(coalesce(text_length, 0) AS BIGINT) AS text_length
FROM (
    SELECT 'Speciality_month_diff_campaign_June' AS deliverable, false AS compressed,
        count(*) AS row_count, sum(length(speciality)) AS text_length
    FROM age_report
    UNION ALL
    SELECT 'Content_template_analysis_June', false, count(*), sum(length(template_content))
    FROM template_report
    UNION ALL
    SELECT 'All_content_data_Current', true, count(*), sum(length(title)) FROM content_catalog
)
