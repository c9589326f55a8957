-- Distinct readers and views of each tag.
-- uses: item_reads
WITH carried AS (
    SELECT DISTINCT content_type, content_id, term_id, name AS tag_name
    FROM content_terms
    JOIN content_items USING (content_type, content_id)
    JOIN lookups ON kind = 'mesh' AND id = term_id
    WHERE bridge = 'tag' AND tag_status IN (1, 2)
)
SELECT term_id, tag_name, count(DISTINCT (content_type, content_id)) AS tagged_items,
    count(DISTINCT uid) AS readers, count(uid) AS views
FROM carried
LEFT JOIN item_reads USING (content_type, content_id)
GROUP BY term_id, tag_name
