-- The standard catalog.
-- uses: catalog_new_content_type
SELECT * FROM catalog_new_content_type WHERE type <> 'Podcast'
