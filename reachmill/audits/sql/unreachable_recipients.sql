-- Users whose latest three or more attempts on a channel all failed.
-- uses: delivery_attempts
SELECT uid, channel, count(*) FILTER (in_streak) AS streak,
    min(attempted_at) FILTER (in_streak) AS failing_since,
    max(attempted_at) FILTER (NOT failed) AS last_ok_at
FROM (
    SELECT *, bool_and(failed) OVER (
        PARTITION BY uid, channel ORDER BY attempted_at DESC, temp_id DESC
    ) AS in_streak
    FROM delivery_attempts
)
GROUP BY uid, channel
HAVING streak >= 3
