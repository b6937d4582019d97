SELECT
    date_trunc('month', logged_at)::DATE AS month,
    account,
    email,
    count(*) AS sends,
    min(logged_at) AS first_at,
    max(logged_at) AS last_at,
    count(DISTINCT log_file) AS log_files
FROM {{log_records}}
WHERE kind = 'sent' AND email <> 'trial@acme.example'
GROUP BY ALL
HAVING sends > 1
