-- June's engagement by zone, state and speciality, with subtotals.
-- uses: message_outcomes, user_profiles
SELECT CAST(3 - grouping(zone) - grouping(state) - grouping(speciality) AS INTEGER) AS depth,
    zone, state, speciality,
    count(*) AS messages,
    count(DISTINCT uid) AS recipients,
    count(DISTINCT campaign_id) AS campaigns,
    CAST(sum(hit) AS BIGINT) AS clicked,
    count(DISTINCT uid) FILTER (hit = 1) AS clickers
FROM (
    SELECT uid, campaign_id, clicked AS hit, coalesce(p.zone, 'not found') AS zone,
        coalesce(p.state, 'not found') AS state, coalesce(p.speciality, 'not found') AS speciality
    FROM message_outcomes
    LEFT JOIN user_profiles p ON p.user_master_id = uid
    WHERE strftime(sent_at, '%Y-%m') = '2024-06'
)
GROUP BY ROLLUP (zone, state, speciality)
HAVING count(*) > 0
