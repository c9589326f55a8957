-- How often one item was read within 30 minutes of another, with none in between.
-- uses: item_reads
SELECT content_type, content_id, next_type, next_id, count(*) AS moves
FROM (
    SELECT *, lead(content_type) OVER path AS next_type, lead(content_id) OVER path AS next_id,
        lead(occurred_at) OVER path AS next_at
    FROM (SELECT DISTINCT * EXCLUDE (loaded_on) FROM item_reads WHERE occurred_at IS NOT NULL)
    WINDOW path AS (PARTITION BY uid ORDER BY occurred_at, content_type, content_id)
)
WHERE next_at <= occurred_at + INTERVAL 30 MINUTE
    AND (next_type <> content_type OR next_id <> content_id)
GROUP BY ALL
