-- Messages, clicks and activity of each profiled user up to June 2024.
-- uses: audience, message_outcomes
WITH active AS (
    SELECT user_data_id AS uid, count(DISTINCT CAST(occurred_at AS DATE)) AS active_days,
        max(occurred_at) AS last_active_at
    FROM user_activities
    WHERE occurred_at < '2024-07-01'
    GROUP BY ALL
)
SELECT a.uid, speciality, usertype,
    (SELECT count(*) FROM message_outcomes o WHERE o.uid = a.uid) AS messages,
    (SELECT count(*) FROM message_outcomes o WHERE o.uid = a.uid AND o.clicked = 1) AS clicked,
    (
        SELECT channel_name FROM message_outcomes o WHERE o.uid = a.uid AND o.clicked = 1
        GROUP BY channel_name ORDER BY count(*) DESC, channel_name LIMIT 1
    ) AS best_channel,
    coalesce(active.active_days, 0) AS active_days,
    last_active_at
FROM audience a
LEFT JOIN active ON active.uid = a.uid
