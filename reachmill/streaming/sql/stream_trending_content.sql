-- The ten most viewed items per content type and run of seven days.
-- uses: item_reads
SELECT window_start, content_type,
    CAST(row_number() OVER (
        PARTITION BY window_start, content_type ORDER BY count(*) DESC, content_id
    ) AS INTEGER) AS place,
    content_id, count(*) AS views
FROM (
    SELECT *, CAST(occurred_at AS DATE) - CAST(ago AS INTEGER) AS window_start
    FROM item_reads, range(7) AS days(ago)
    WHERE loaded_on - CAST(occurred_at AS DATE) BETWEEN 0 AND 7
)
GROUP BY window_start, content_type, content_id
QUALIFY place <= 10
