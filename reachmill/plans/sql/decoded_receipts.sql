-- All receipts, with the name and priority of their status.
SELECT * REPLACE (
        CASE status WHEN 1 THEN 'Sent' WHEN 2 THEN 'Delivered' WHEN 3 THEN 'Rejected'
            WHEN 4 THEN 'Seen' ELSE CAST(status AS VARCHAR) END AS status
    ),
    CASE l.status WHEN 4 THEN 4 WHEN 2 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS priority
FROM notification_logs l
