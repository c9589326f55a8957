-- Volume, recipients and click share per channel, service and month of 2024.
-- uses: message_outcomes
WITH sent AS (
    SELECT *, CAST(date_trunc('month', sent_at) AS DATE) AS send_month
    FROM message_outcomes
    WHERE year(sent_at) = 2024
), months AS (
    SELECT channel_name, service_name, send_month, count(*) AS messages,
        count(DISTINCT uid) AS recipients, avg(clicked) AS click_share
    FROM sent
    GROUP BY ALL
), reached AS (
    SELECT channel_name, service_name, m.send_month, count(DISTINCT uid) AS to_date,
        count(DISTINCT uid) FILTER (s.send_month < m.send_month) AS earlier
    FROM months m
    JOIN sent s USING (channel_name, service_name)
    WHERE s.send_month <= m.send_month
    GROUP BY ALL
)
SELECT m.channel_name, m.service_name, m.send_month, m.messages, m.recipients,
    r.to_date - r.earlier AS new_recipients, r.to_date AS recipients_to_date, m.click_share,
    p.click_share AS previous_click_share, m.messages - p.messages AS message_change
FROM months m
JOIN reached r USING (channel_name, service_name, send_month)
LEFT JOIN months p ON p.channel_name = m.channel_name AND p.service_name = m.service_name
    AND p.send_month = m.send_month - INTERVAL 1 MONTH
