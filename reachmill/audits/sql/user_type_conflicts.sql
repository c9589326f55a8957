-- Users by the type in their profile and the type of their account.
-- uses: user_profiles, account_types
SELECT profile_type, account_type, count(*) AS users,
    profile_type = account_type AND profile_type <> 'not found' AS agrees
FROM (
    SELECT
        if(p.user_master_id IS NULL, 'no profile', coalesce(p.user_type, 'not found'))
            AS profile_type,
        if(a.uid IS NULL, 'no account', coalesce(a.usertype, 'not found')) AS account_type
    FROM user_profiles p
    FULL JOIN account_types a ON a.uid = p.user_master_id
)
GROUP BY profile_type, account_type
