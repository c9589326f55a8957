-- Three unread, unpromoted items and a working channel for each doctor and student.
-- uses: audience, unreachable_recipients, unpromoted_content, item_specialities, item_reads
WITH users AS (
    SELECT uid, speciality, CASE
        WHEN uid NOT IN (SELECT uid FROM unreachable_recipients WHERE channel = 'whatsapp')
            THEN 'whatsapp'
        WHEN uid NOT IN (SELECT uid FROM unreachable_recipients WHERE channel = 'sms')
            THEN 'sms' END AS channel
    FROM audience
    WHERE usertype IN ('doctor', 'Medical Student')
)
SELECT uid,
    CAST(row_number() OVER (PARTITION BY uid ORDER BY readers DESC, content_type, content_id)
        AS INTEGER) AS place,
    channel, speciality, content_type, content_id, readers
FROM users
JOIN (SELECT DISTINCT * FROM item_specialities) USING (speciality)
JOIN unpromoted_content USING (content_type, content_id)
ANTI JOIN item_reads USING (uid, content_type, content_id)
WHERE channel IS NOT NULL
QUALIFY place <= 3
