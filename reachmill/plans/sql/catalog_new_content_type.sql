-- The catalog with podcasts.
-- uses: item_details
SELECT
    content_id AS type_id,
    coalesce(title, 'not found') AS title,
    coalesce(if(content_type IN (1, 8), substring(body, 1, 200), NULL), '') AS description,
    coalesce(
        CASE WHEN content_type <= 3 THEN category.name WHEN content_type = 7 THEN 'none'
            ELSE category_text END,
        'not found'
    ) AS category_name,
    coalesce(strftime(published_at, '%Y-%m-%d %H:%M:%S'), 'not found') AS publication_date,
    status,
    coalesce(specialities, 'not found') AS specialities,
    label AS type,
    coalesce(primary_tag, 'not found') AS primary_tag,
    coalesce(secondary_tag, 'not found') AS secondary_tag,
    reach,
    popularity
FROM item_details
LEFT JOIN lookups category ON category.kind = category_kind AND category.id = category_id
