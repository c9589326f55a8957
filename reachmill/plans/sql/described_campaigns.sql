-- Every campaign with its names resolved, before any is left out.
-- uses: campaign_templates
SELECT
    c.id AS campaign_id,
    coalesce(c.name, 'None') AS name,
    regexp_replace(c.campaign_utmsource, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        AS campaign_utmsource,
    coalesce(department.name, 'not found') AS department_name,
    coalesce(service.name, 'not found') AS service_name,
    coalesce(c.campaign_content_id, 0) AS campaign_content_id,
    coalesce(kind_of.name, 'None') AS campaign_type,
    coalesce(channel.name, 'None') AS channel_name,
    c.final_request_id AS transaction_id,
    c.sent_at AS final_datetime,
    CASE c.campaign_sending_type WHEN 1 THEN 'schedule' WHEN 0 THEN 'instant' ELSE 'unknown' END
        AS sending_type,
    t.template_name,
    t.template_content,
    CAST(c.sent_at AS DATE) AS final_date,
    strftime(c.sent_at, '%H:%M:%S') AS final_time,
    c.final_datetime AS finalised_at
FROM (SELECT *, coalesce(schedule_date_time, final_datetime) AS sent_at FROM campaigns) c
JOIN campaign_templates t ON t.campaign_id = c.id
LEFT JOIN lookups department
    ON department.kind = 'departments' AND department.id = c.campaign_department_id
LEFT JOIN lookups service ON service.kind = 'services' AND service.id = c.campaign_service_id
LEFT JOIN lookups kind_of
    ON kind_of.kind = 'campaigntypes' AND kind_of.id = c.campaign_campaigntype_id
LEFT JOIN lookups channel ON channel.kind = 'channels' AND channel.id = c.campaign_channel_id
