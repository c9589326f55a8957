-- The tags of each item of the standard catalog.
-- uses: item_details
SELECT content_type, content_id, primary_tag, secondary_tag
FROM item_details
WHERE content_type <= 7
