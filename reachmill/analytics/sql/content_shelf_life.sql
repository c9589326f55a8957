-- June's reads per item by content type and age.
-- uses: item_reads
SELECT content_type,
    CAST(least(date_diff('month', published_at, TIMESTAMP '2024-06-01'), 12) AS INTEGER)
        AS age_months,
    count(*) AS items,
    count(*) FILTER (june_reads > 0) AS items_read,
    CAST(sum(june_reads) AS BIGINT) AS views,
    median(june_reads) AS median_views
FROM (
    SELECT content_type, published_at,
        count(*) FILTER (strftime(occurred_at, '%Y-%m') = '2024-06') AS june_reads
    FROM content_items
    LEFT JOIN item_reads USING (content_type, content_id)
    WHERE published_at < '2024-07-01'
    GROUP BY content_type, content_id, published_at
)
GROUP BY ALL
