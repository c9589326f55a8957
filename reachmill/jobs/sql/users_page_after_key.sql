-- The 50,000 users that follow user 100.
-- uses: user_profiles
SELECT row_number() OVER (ORDER BY user_master_id) AS row_no, user_master_id AS uid,
    first_name, last_name, speciality
FROM user_profiles
WHERE user_master_id > 100
QUALIFY row_no <= 50000
