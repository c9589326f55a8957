-- Template texts against their channel's click share, by Wilson interval.
-- uses: message_outcomes
WITH texts AS (
    SELECT o.channel_name, template_content, count(*) AS n, CAST(sum(clicked) AS BIGINT) AS hits,
        avg(clicked) AS p, CAST(1.96 AS DOUBLE) AS z
    FROM message_outcomes o
    JOIN campaign_base USING (campaign_id)
    WHERE status <> 'Rejected' AND template_content NOT IN ('None', 'nan')
    GROUP BY ALL
), bounds AS (
    SELECT *,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS half,
        sum(hits) OVER channel / sum(n) OVER channel AS channel_share
    FROM texts
    WINDOW channel AS (PARTITION BY channel_name)
)
SELECT channel_name, template_content, n AS messages, hits AS clicked,
    if(hits = 0, 0, centre - half) AS share_low,
    if(hits = n, 1, centre + half) AS share_high,
    CASE WHEN share_low > channel_share THEN 'better' WHEN share_high < channel_share THEN 'worse'
        ELSE 'unclear' END AS verdict
FROM bounds
