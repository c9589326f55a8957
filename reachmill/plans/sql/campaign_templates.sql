-- Each campaign's template, from the table that its channel code selects.
SELECT
    c.id AS campaign_id,
    CASE WHEN c.routed THEN coalesce(t.name, 'None') ELSE 'nan' END AS template_name,
    CASE
        WHEN c.code = 'email' THEN coalesce(t.email_subject, 'None')
        WHEN c.routed THEN coalesce(t.content, 'None')
        ELSE 'nan'
    END AS template_content
FROM (
    SELECT id, template_id, lower(campaign_channel_code) AS code,
        code IN ('sms', 'whatsapp', 'platform', 'email') AS routed
    FROM campaigns
) c
LEFT JOIN lookups t ON t.kind = c.code || '_templates' AND t.id = c.template_id
