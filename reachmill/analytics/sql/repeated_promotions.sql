-- Content that reached the same users at several times.
-- uses: message_outcomes
SELECT service_name, campaign_content_id,
    count(DISTINCT uid) AS recipients,
    count(DISTINCT uid) FILTER (again) AS repeat_recipients,
    count(*) FILTER (NOT again) AS first_messages,
    count(*) FILTER (NOT again AND clicked = 1) AS first_clicked,
    count(*) FILTER (again) AS repeat_messages,
    count(*) FILTER (again AND clicked = 1) AS repeat_clicked
FROM (
    SELECT *,
        sent_at > min(sent_at) OVER (PARTITION BY service_name, campaign_content_id, uid) AS again
    FROM message_outcomes
    WHERE uid <> 0 AND campaign_content_id <> 0 AND status <> 'Rejected'
)
GROUP BY service_name, campaign_content_id
HAVING repeat_recipients > 0
