WITH failed AS (
    SELECT logged_at, account, error FROM {{log_records}} WHERE kind = 'failed'
    UNION ALL
    SELECT replied_at, cu_id, error FROM (SELECT DISTINCT * FROM send_replies) WHERE error IS NOT NULL
),
reasons AS (
    SELECT
        date_trunc('month', logged_at)::DATE AS month,
        trim(regexp_replace(split_part(error, chr(10), 1), '[0-9]+', '#', 'g'), ' ') AS reason,
        count(*) AS failures,
        count(DISTINCT account) AS accounts
    FROM failed
    GROUP BY ALL
)
SELECT *, failures / sum(failures) OVER (PARTITION BY month) AS share FROM reasons
