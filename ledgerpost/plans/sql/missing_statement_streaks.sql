WITH lacking AS (
    SELECT account, date_trunc('month', logged_at)::DATE AS month, count(*) AS lines
    FROM {{log_records}}
    WHERE kind = 'missing' OR (kind = 'sent' AND email <> 'trial@acme.example')
    GROUP BY ALL
    HAVING NOT bool_or(kind = 'sent')
),
marked AS (
    SELECT *, lag(month) OVER (PARTITION BY account ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS opens
    FROM lacking
)
SELECT
    account,
    min(month) AS first_month,
    max(month) AS last_month,
    count(*)::INTEGER AS months,
    sum(lines)::BIGINT AS warnings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY month) AS streak FROM marked)
GROUP BY account, streak
HAVING count(*) > 1
