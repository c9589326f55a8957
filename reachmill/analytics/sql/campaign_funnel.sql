-- Each campaign's funnel and its rank in its department.
-- uses: message_outcomes
SELECT campaign_id, department_name,
    count(*) AS messages,
    count(DISTINCT uid) AS recipients,
    count(*) FILTER (status = 'Rejected') AS rejected,
    count(*) FILTER (status IN ('Delivered', 'Seen')) AS delivered,
    count(*) FILTER (status = 'Seen') AS seen,
    CAST(sum(o.clicked) AS BIGINT) AS clicked,
    delivered / messages AS delivery_rate,
    avg(o.clicked) AS click_share,
    rank() OVER (PARTITION BY department_name ORDER BY sum(o.clicked) DESC) AS department_rank
FROM message_outcomes o
JOIN campaign_base USING (campaign_id)
GROUP BY campaign_id, department_name
