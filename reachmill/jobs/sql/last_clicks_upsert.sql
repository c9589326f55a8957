-- Each pair's last click, and the first load that held it.
SELECT short_url_id, uid, visited_at + INTERVAL 330 MINUTE AS last_clicked_at,
    CAST(date_trunc('month', loaded_on) AS DATE) AS changed_in
FROM short_url_visits
WHERE short_url_id IS NOT NULL AND uid IS NOT NULL AND visited_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY short_url_id, uid ORDER BY visited_at DESC, loaded_on) = 1
