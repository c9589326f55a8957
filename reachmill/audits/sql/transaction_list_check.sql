-- The campaigns whose transaction list is not valid JSON.
-- uses: campaign_base
SELECT id AS campaign_id, final_request_id,
    id IN (SELECT b.campaign_id FROM campaign_base b) AS blocks_run
FROM campaigns
WHERE NOT json_valid(replace(final_request_id, chr(10), ''))
