-- June's click rate among doctors and students.
-- uses: click_fact, audience
SELECT campaign_id, speciality, service_name, campaign_content_id, usertype,
    count(DISTINCT uid) AS uid_count,
    CAST(sum(user_clicked) AS BIGINT) AS user_clicked_count,
    round_even(user_clicked_count / uid_count * 100 * 100, 0) / 100 AS click_rate
FROM click_fact
JOIN audience USING (uid)
WHERE strftime(final_datetime, '%Y-%m') = '2024-06' AND channel_name IN ('sms', 'whatsapp')
    AND usertype IN ('doctor', 'Medical Student') AND speciality IS NOT NULL
GROUP BY campaign_id, speciality, service_name, campaign_content_id, usertype
