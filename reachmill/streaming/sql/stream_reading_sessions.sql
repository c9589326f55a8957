-- Each user's runs of views without a pause of more than 30 minutes.
-- uses: timely_views
WITH marked AS (
    SELECT *, coalesce(
        occurred_at > lag(occurred_at) OVER (PARTITION BY uid ORDER BY occurred_at)
            + INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM timely_views
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid ORDER BY occurred_at) AS number
    FROM marked
)
SELECT uid, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS views,
    count(DISTINCT (activity_service_type_id, activity_page_id)) AS distinct_pages
FROM numbered
GROUP BY uid, number
