-- Every campaign's transaction list as numbered rows.
WITH texts AS (
    SELECT id, final_request_id AS original, replace(final_request_id, chr(10), '') AS text
    FROM campaigns
    WHERE final_request_id <> ''
), lists AS (
    SELECT id, CASE
        WHEN NOT json_valid(text) THEN [to_json(original)]
        WHEN json_type(text) = 'ARRAY' THEN json_extract(text, '$[*]')
        ELSE [json(text)]
    END AS elements
    FROM texts
), ids AS (
    SELECT id, position, element ->> '$' AS transaction_id
    FROM (
        SELECT id, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
        FROM lists
    )
    WHERE json_type(element) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
)
SELECT
    c.id AS campaign_id,
    CAST(count(ids.position) OVER (PARTITION BY c.id ORDER BY ids.position) AS INTEGER) AS ordinal,
    ids.transaction_id
FROM campaigns c
LEFT JOIN ids ON ids.id = c.id
