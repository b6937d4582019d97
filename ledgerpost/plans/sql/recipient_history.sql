WITH sent AS (
    SELECT *, lower(trim(email, ' ')) AS address
    FROM {{log_records}}
    WHERE kind = 'sent' AND email <> 'trial@acme.example'
),
marked AS (
    SELECT *, row_number() OVER history AS place, lag(address) OVER history IS DISTINCT FROM address AS opens
    FROM sent
    WINDOW history AS (PARTITION BY account ORDER BY logged_at, log_file, line_no)
),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY place))::INTEGER AS period_no FROM marked
)
SELECT
    account, period_no, address,
    min(logged_at) AS valid_from,
    lead(min(logged_at)) OVER (PARTITION BY account ORDER BY period_no) AS valid_to,
    count(*) AS sends
FROM numbered
GROUP BY account, period_no, address
