-- Users with more than three messages within seven days.
WITH contacts AS (
    SELECT uid, temp_id, min(logged_at) AS sent_at
    FROM notification_logs
    WHERE temp_id IS NOT NULL AND uid <> 0 AND logged_at IS NOT NULL
    GROUP BY uid, temp_id
), loads AS (
    SELECT uid, a.temp_id, a.sent_at, count(*) AS in_week
    FROM contacts a
    JOIN contacts b USING (uid)
    WHERE b.sent_at > a.sent_at - INTERVAL 168 HOUR AND b.sent_at <= a.sent_at
    GROUP BY ALL
)
SELECT uid, count(*) AS contacts, count(*) FILTER (in_week > 3) AS breaches,
    max(in_week) AS peak_load, min(sent_at) FILTER (in_week > 3) AS first_breach_at
FROM loads
GROUP BY uid
HAVING breaches > 0
