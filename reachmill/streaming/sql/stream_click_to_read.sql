-- Each timely click with its user's first view in the next 30 minutes.
-- uses: timely_views
WITH clicks AS (
    SELECT DISTINCT short_url_id, uid, visited_at + INTERVAL 330 MINUTE AS clicked_at
    FROM short_url_visits
    WHERE short_url_id IS NOT NULL AND uid <> 0
        AND loaded_on - CAST(clicked_at AS DATE) BETWEEN 0 AND 7
)
SELECT c.*, v.occurred_at AS viewed_at, v.activity_service_type_id, v.activity_page_id
FROM clicks c
LEFT JOIN timely_views v
    ON v.uid = c.uid AND v.occurred_at BETWEEN c.clicked_at AND c.clicked_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY c.short_url_id, c.uid, c.clicked_at
    ORDER BY v.occurred_at, v.activity_service_type_id, v.activity_page_id
) = 1
