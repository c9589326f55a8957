-- The sent messages that got no answer within 24 hours.
WITH timely AS (
    SELECT *
    FROM notification_logs
    WHERE temp_id IS NOT NULL AND status IS NOT NULL
        AND loaded_on - CAST(logged_at AS DATE) BETWEEN 0 AND 7
), sent AS (
    SELECT temp_id, min(logged_at) AS sent_at, min(logged_at) + INTERVAL 24 HOUR AS due_at
    FROM timely
    WHERE status = 1
    GROUP BY temp_id
)
SELECT *
FROM sent s
WHERE due_at <= (SELECT max(logged_at) FROM timely) AND NOT EXISTS (
    SELECT 1 FROM timely a
    WHERE a.temp_id = s.temp_id AND a.status IN (2, 3, 4) AND a.logged_at <= s.due_at
)
