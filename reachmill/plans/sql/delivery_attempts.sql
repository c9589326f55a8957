-- One row per message, known recipient and channel, and whether it failed.
SELECT temp_id, uid, channel, min(logged_at) AS attempted_at,
    bool_or(status = 3) AND bool_and(status NOT IN (2, 4)) AS failed
FROM notification_logs
WHERE temp_id IS NOT NULL AND uid <> 0 AND channel IS NOT NULL AND status IS NOT NULL
    AND logged_at IS NOT NULL
GROUP BY temp_id, uid, channel
