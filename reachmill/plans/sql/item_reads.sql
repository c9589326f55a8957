-- Signed-in users' views of existing items, repeats included.
-- uses: content_types
SELECT i.content_type, i.content_id, a.user_data_id AS uid, a.occurred_at, a.loaded_on
FROM user_activities a
JOIN content_types t ON t.activity_type = a.activity_service_type_id
JOIN content_items i ON i.content_type = t.content_type AND i.content_id = a.activity_page_id
WHERE a.user_data_id <> 0
