WITH replies AS (
    SELECT *, max(replied_at) FILTER (error IS NULL) OVER (PARTITION BY address) AS last_accepted_at
    FROM (SELECT *, lower(trim(email, ' ')) AS address FROM send_replies)
    WHERE address <> ''
)
SELECT
    address,
    count(DISTINCT run_date) AS refused_runs,
    count(DISTINCT cu_id) AS accounts,
    min(replied_at) AS first_refused_at,
    max(replied_at) AS last_refused_at,
    last_accepted_at
FROM replies
WHERE error IS NOT NULL AND status_code IN (400, 550) AND (last_accepted_at IS NULL OR replied_at > last_accepted_at)
GROUP BY ALL
HAVING refused_runs >= 2
