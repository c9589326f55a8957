-- Labels, bounds and campaign counts of every month in which a campaign was finalised.
WITH dated AS (
    SELECT final_datetime, coalesce(schedule_date_time, final_datetime) AS sent_at
    FROM campaigns
    WHERE final_datetime IS NOT NULL
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', final_datetime) AS DATE) AS first_day FROM dated
)
SELECT
    strftime(first_day, '%Y-%m') AS target_month,
    strftime(first_day, '%B %Y') AS month_label,
    strftime(first_day, '%b') AS month_short,
    strftime(first_day, '%d-%m-%Y') AS report_date,
    CAST(date_trunc('year', first_day) AS DATE) AS window_start,
    last_day(first_day) + 1 AS window_end,
    last_day(first_day) + 2 AS run_date,
    count(*) AS fetched,
    count(*) FILTER (month(sent_at) BETWEEN least(month(first_day), 2) AND month(first_day))
        AS kept,
    count(*) FILTER (date_trunc('month', sent_at) = first_day) AS reported
FROM months
JOIN dated ON year(final_datetime) = year(first_day) AND month(final_datetime) <= month(first_day)
GROUP BY first_day
