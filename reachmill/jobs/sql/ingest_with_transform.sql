-- The profiles with stripped names and a decoded CRM status.
-- uses: user_profiles
SELECT user_master_id AS uid,
    regexp_replace(first_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS first_name,
    regexp_replace(last_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS last_name,
    crmstatus
FROM user_profiles
