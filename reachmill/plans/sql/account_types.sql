-- The type of every real account.
SELECT a.user_master_id AS uid, t.name AS usertype
FROM user_master a
LEFT JOIN lookups t ON t.kind = 'account_types' AND t.id = a.master_user_type_id
WHERE a.user_master_id > 0
