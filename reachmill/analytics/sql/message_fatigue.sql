-- Click share by the number of messages in the 30 days before.
-- uses: message_outcomes
WITH arrived AS (
    SELECT * FROM message_outcomes WHERE uid <> 0 AND status <> 'Rejected'
), pressured AS (
    SELECT *, (
        SELECT count(*) FROM arrived b
        WHERE b.uid = a.uid AND b.sent_at < a.sent_at AND b.sent_at >= a.sent_at - INTERVAL 720 HOUR
    ) AS pressure
    FROM arrived a
)
SELECT channel_name, CAST(least(pressure, 10) AS INTEGER) AS prior_messages, count(*) AS messages,
    count(DISTINCT uid) AS recipients, CAST(sum(p.clicked) AS BIGINT) AS clicked,
    avg(p.clicked) AS click_share
FROM pressured p
GROUP BY ALL
