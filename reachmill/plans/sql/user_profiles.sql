-- Every real user's profile with its names.
SELECT
    u.uid AS user_master_id,
    u.first_name,
    u.last_name,
    (SELECT name FROM lookups WHERE kind = 'usertypes' AND id = u.user_type_id) AS user_type,
    CASE u.crmstatus WHEN 0 THEN 'New / Pending' WHEN 1 THEN 'Assigned' WHEN 2 THEN 'in-Progress'
        WHEN 3 THEN 'Onboarded' WHEN 4 THEN 'Approved' WHEN 5 THEN 'Disapproved'
        ELSE CAST(u.crmstatus AS VARCHAR) END AS crmstatus,
    (SELECT name FROM lookups WHERE kind = 'degrees' AND id = u.degree_id) AS degree_name,
    u.gender AS sex,
    (SELECT name FROM lookups WHERE kind = 'zones' AND id = u.zone_id) AS zone,
    (SELECT name FROM lookups WHERE kind = 'specialties' AND id = u.primary_specialty)
        AS speciality,
    (SELECT name FROM lookups WHERE kind = 'cities' AND id = u.city_id) AS city,
    (SELECT name FROM lookups WHERE kind = 'states' AND id = u.state_id) AS state,
    (SELECT name FROM lookups WHERE kind = 'countries' AND id = u.country_id) AS country,
    (SELECT name FROM lookups WHERE kind = 'councils' AND id = u.council_id) AS medical_council
FROM user_data_index u
WHERE u.uid > 0
