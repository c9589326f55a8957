-- Each campaign's messages inside and outside its content's specialities.
-- uses: message_outcomes, audience, content_types, item_specialities
WITH aims AS (
    SELECT service_name, content_id AS campaign_content_id, list(speciality) AS meant_for
    FROM item_specialities
    JOIN content_types USING (content_type)
    WHERE content_id <> 0
    GROUP BY ALL
)
SELECT campaign_id,
    count(*) FILTER (list_contains(meant_for, speciality)) AS on_target,
    count(*) FILTER (NOT list_contains(meant_for, speciality)) AS off_target,
    count(*) FILTER (speciality IS NULL) AS unknown_target,
    count(*) FILTER (list_contains(meant_for, speciality) AND clicked = 1) AS on_target_clicked,
    count(*) FILTER (NOT list_contains(meant_for, speciality) AND clicked = 1) AS off_target_clicked
FROM message_outcomes
JOIN aims USING (service_name, campaign_content_id)
LEFT JOIN audience USING (uid)
GROUP BY campaign_id
