-- The real items of all eight types with their lists and counts, before placeholders.
-- uses: content_types, item_reads
WITH specialities AS (
    SELECT content_type, content_id,
        coalesce(string_agg(DISTINCT name, ', ' ORDER BY name), if(content_type <= 3, '', NULL))
            AS specialities
    FROM content_terms
    JOIN lookups ON kind = 'content_specialities' AND id = term_id
    WHERE bridge = 'speciality'
    GROUP BY content_type, content_id
), tags AS (
    SELECT content_type, content_id,
        string_agg(name, ', ' ORDER BY name) FILTER (tag_status = 1) AS primary_tag,
        string_agg(name, ', ' ORDER BY name) FILTER (tag_status = 2) AS secondary_tag
    FROM content_terms
    JOIN lookups ON kind = 'mesh' AND id = term_id
    WHERE bridge = 'tag'
    GROUP BY content_type, content_id
), counts AS (
    SELECT content_type, content_id, count(DISTINCT uid) AS reach, count(*) AS popularity
    FROM item_reads
    GROUP BY content_type, content_id
)
SELECT * REPLACE (coalesce(reach, 0) AS reach, coalesce(popularity, 0) AS popularity)
FROM content_items
JOIN content_types USING (content_type)
LEFT JOIN specialities USING (content_type, content_id)
LEFT JOIN tags USING (content_type, content_id)
LEFT JOIN counts USING (content_type, content_id)
WHERE content_type > 3 OR content_id > 0
