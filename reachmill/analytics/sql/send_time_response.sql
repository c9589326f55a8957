-- Click share by channel, weekday and hour of sending.
-- uses: message_outcomes
SELECT channel_name,
    CAST(isodow(sent_at) AS INTEGER) AS send_weekday,
    CAST(hour(sent_at) AS INTEGER) AS send_hour,
    count(*) AS messages,
    count(DISTINCT campaign_id) AS campaigns,
    CAST(sum(o.clicked) AS BIGINT) AS clicked,
    avg(o.clicked) AS click_share,
    avg(o.clicked) / nullif(max(channel_share), 0) AS lift
FROM (
    SELECT *, avg(clicked) OVER (PARTITION BY channel_name) AS channel_share
    FROM message_outcomes
    WHERE status <> 'Rejected'
) o
GROUP BY ALL
