-- The best row of the delivery log for each message.
-- uses: delivery_log
SELECT *
FROM delivery_log
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY
        CASE status WHEN 'Seen' THEN 1 WHEN 'Delivered' THEN 2 WHEN 'Sent' THEN 3
            WHEN 'Rejected' THEN 4 ELSE 5 END,
        uid, channel, status, campaign_id, transaction_id, created_at
) = 1
