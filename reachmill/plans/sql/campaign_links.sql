-- Each covered campaign with the real links of its UTM source.
-- uses: campaign_base, described_links
SELECT c.*, l.shorturl_id, l.url_key, l.service_code, l.page_id, l.user_name, l.created_at
FROM campaign_base c
JOIN described_links l ON l.campaign_utmsource = c.campaign_utmsource
WHERE NOT regexp_matches(lower(l.campaign), '(?s).(self|ab)$')
