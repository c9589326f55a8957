-- Each sent link's visits by kind of visitor.
-- uses: click_fact
WITH links AS (
    SELECT shorturl_id, count(DISTINCT uid) FILTER (uid <> 0) AS recipients
    FROM click_fact
    GROUP BY shorturl_id
), visits AS (
    SELECT short_url_id AS shorturl_id, uid, CASE
        WHEN coalesce(uid, 0) = 0 THEN 'anonymous'
        WHEN EXISTS (
            SELECT 1 FROM click_fact f WHERE f.shorturl_id = v.short_url_id AND f.uid = v.uid
        ) THEN 'recipient'
        ELSE 'other'
    END AS visitor
    FROM short_url_visits v
)
SELECT shorturl_id, recipients,
    count(*) FILTER (visitor = 'recipient') AS recipient_visits,
    count(DISTINCT uid) FILTER (visitor = 'recipient') AS recipient_visitors,
    count(*) FILTER (visitor = 'other') AS other_visits,
    count(DISTINCT uid) FILTER (visitor = 'other') AS other_visitors,
    count(*) FILTER (visitor = 'anonymous') AS anonymous_visits
FROM links
LEFT JOIN visits USING (shorturl_id)
GROUP BY shorturl_id, recipients
