-- The campaigns that the run for June 2024 covers.
-- uses: described_campaigns
SELECT * EXCLUDE (finalised_at)
FROM described_campaigns
WHERE finalised_at >= '2024-01-01' AND finalised_at < '2024-07-01'
    AND month(final_datetime) BETWEEN 2 AND 6
    AND campaign_utmsource IS NOT NULL AND transaction_id IS NOT NULL
