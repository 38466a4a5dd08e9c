-- Two-valued gender label of every account.
SELECT id, gender, CASE WHEN gender IN ('Male', 'male') THEN 'Male' ELSE 'Female' END AS gender_label
FROM accounts
