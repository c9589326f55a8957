-- The five items most often opened after each item.
-- uses: content_moves
SELECT content_type, content_id,
    CAST(row_number() OVER (
        PARTITION BY content_type, content_id ORDER BY moves DESC, next_type, next_id
    ) AS INTEGER) AS place,
    next_type, next_id, moves,
    moves / sum(moves) OVER (PARTITION BY content_type, content_id) AS share
FROM content_moves
QUALIFY place <= 5
