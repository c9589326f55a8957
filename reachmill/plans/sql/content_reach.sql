-- Readers and views of each item of the standard catalog.
-- uses: item_details
SELECT content_type, content_id, reach, popularity FROM item_details WHERE content_type <= 7
