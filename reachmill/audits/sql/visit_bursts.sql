-- Link and user pairs with ten visits or more within a minute.
WITH visits AS (
    SELECT DISTINCT short_url_id, uid, visited_at FROM short_url_visits WHERE uid <> 0
), loads AS (
    SELECT short_url_id, uid, a.visited_at, count(*) AS in_minute
    FROM visits a
    JOIN visits b USING (short_url_id, uid)
    WHERE b.visited_at > a.visited_at - INTERVAL 60 SECOND AND b.visited_at <= a.visited_at
    GROUP BY ALL
)
SELECT short_url_id, uid, max(in_minute) AS peak_visits,
    first(visited_at ORDER BY in_minute DESC, visited_at) AS peak_at, count(*) AS visits
FROM loads
GROUP BY short_url_id, uid
HAVING peak_visits >= 10
