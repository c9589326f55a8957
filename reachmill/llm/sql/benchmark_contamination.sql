WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''),
                                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)),
numbered AS (
    SELECT is_item, id, text_number, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS text_number FROM texts)),
runs AS (
    SELECT is_item, id, n_words, place,
           list(word) OVER (PARTITION BY text_number ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM numbered),
windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)),
occurrences AS (
    SELECT runs.id, item_id, unnest(range(place, place + size)) AS hit_place
    FROM runs, (SELECT DISTINCT len(run) AS size FROM windows), windows
    WHERE NOT is_item AND len(runs.run) >= size AND runs.run[:size] = windows.run),
found AS (
    SELECT id, count(DISTINCT hit_place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences
    GROUP BY id)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
