WITH attempted AS (
    SELECT account, kind AS status, email, logged_at AS event_at, 'log' AS source, log_file, line_no
    FROM {{log_records}}
    WHERE kind IN ('sent', 'failed')
    UNION ALL BY NAME
    SELECT DISTINCT
        cu_id AS account, if(error IS NULL, 'sent', 'failed') AS status, email, replied_at AS event_at,
        'reply' AS source, reply_id
    FROM send_replies
)
SELECT
    account, status, email, event_at, source,
    max(event_at) FILTER (status = 'sent') OVER (PARTITION BY account) AS last_sent_at,
    count(*) OVER (PARTITION BY account) AS attempts
FROM attempted
WHERE email <> 'trial@acme.example'
QUALIFY row_number() OVER (
    PARTITION BY account ORDER BY event_at DESC, reply_id DESC NULLS LAST, log_file DESC, line_no DESC
) = 1
