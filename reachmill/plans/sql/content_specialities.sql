-- The specialities of each item of the standard catalog.
-- uses: item_details
SELECT content_type, content_id, specialities FROM item_details WHERE content_type <= 7
