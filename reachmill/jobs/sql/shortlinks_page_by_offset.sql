-- The 100,000 links of 2024 and later that follow the first 25.
SELECT row_number() OVER (ORDER BY created_at, id) AS row_no, id AS shorturl_id, url_key, created_at
FROM shortlink_short_urls
WHERE created_at >= '2024-01-01'
QUALIFY row_no BETWEEN 26 AND 100025
