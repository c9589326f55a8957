-- Each existing item with each named speciality that it is meant for.
SELECT DISTINCT content_type, content_id, name AS speciality
FROM content_items
JOIN content_terms USING (content_type, content_id)
JOIN lookups ON kind = 'content_specialities' AND id = term_id
WHERE bridge = 'speciality' AND name IS NOT NULL
