-- What the reports know of each profiled user.
-- uses: user_profiles, account_types
SELECT p.user_master_id AS uid, p.speciality, a.usertype, p.state
FROM user_profiles p
LEFT JOIN account_types a ON a.uid = p.user_master_id
