-- The ten items that most users of each speciality read in June 2024.
-- uses: item_reads, audience
SELECT speciality,
    CAST(row_number() OVER (
        PARTITION BY speciality
        ORDER BY count(DISTINCT uid) DESC, count(*) DESC, content_type, content_id
    ) AS INTEGER) AS place,
    content_type, content_id, title, count(DISTINCT uid) AS readers, count(*) AS views
FROM item_reads
JOIN audience USING (uid)
JOIN content_items USING (content_type, content_id)
WHERE strftime(occurred_at, '%Y-%m') = '2024-06' AND speciality IS NOT NULL
GROUP BY speciality, content_type, content_id, title
QUALIFY place <= 10
