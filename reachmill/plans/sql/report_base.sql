-- June's SMS and WhatsApp fact rows for dated content.
-- uses: click_fact, audience, dated_content
SELECT campaign_id, shorturl_id, temp_id, uid, service_name, campaign_content_id, channel_name,
    template_content, final_datetime, user_clicked, speciality, usertype, state, publication_date
FROM click_fact
JOIN dated_content USING (service_name, campaign_content_id)
LEFT JOIN audience USING (uid)
WHERE strftime(final_datetime, '%Y-%m') = '2024-06' AND channel_name IN ('sms', 'whatsapp')
    AND service_name <> 'SPQs'
