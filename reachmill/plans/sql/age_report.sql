-- June's engagement by content, speciality and age of the content.
-- uses: report_base
SELECT service_name, campaign_content_id, speciality,
    CASE WHEN age <= 1 THEN '1' WHEN age = 2 THEN '2' WHEN age = 3 THEN '3' ELSE '3+' END
        AS month_diff,
    count(*) AS count_uid,
    count(DISTINCT uid) AS distinct_uid,
    CAST(sum(user_clicked) AS BIGINT) AS count_user_clicked,
    count(DISTINCT campaign_id) AS unique_campaign_id,
    '01-06-2024' AS report_date
FROM (SELECT *, date_diff('month', publication_date, final_datetime) AS age FROM report_base)
WHERE speciality IS NOT NULL
GROUP BY ALL
