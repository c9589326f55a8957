-- The dated items of the standard catalog under their campaign service, SPQs included.
-- uses: content_types
SELECT service_name, content_id AS campaign_content_id, published_at AS publication_date
FROM content_items
JOIN content_types USING (content_type)
WHERE content_type <= 7 AND published_at IS NOT NULL AND content_id <> 0
    AND (content_type > 3 OR content_id > 0)
