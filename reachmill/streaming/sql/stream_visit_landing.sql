-- Each complete visit once, with its local date and time.
SELECT DISTINCT short_url_id, uid, visited_at,
    CAST(visited_at + INTERVAL 330 MINUTE AS DATE) AS click_date,
    strftime(visited_at + INTERVAL 330 MINUTE, '%H:%M:%S') AS click_time
FROM short_url_visits
WHERE short_url_id IS NOT NULL AND uid IS NOT NULL AND visited_at IS NOT NULL
