-- Every pair of campaigns whose audiences of five or more have a similarity of at least 0.5.
-- uses: message_outcomes
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM (SELECT DISTINCT campaign_id, uid FROM message_outcomes WHERE uid <> 0)
    QUALIFY users >= 5
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS similarity
FROM members a
JOIN members b ON a.uid = b.uid AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.users, b.users
HAVING similarity >= 0.5
