-- What the distinct replies say about each message.
SELECT
    run_date, cu_id, email,
    count(*) AS attempts,
    count(*) FILTER (error IS NULL) AS accepted,
    min(replied_at) AS first_at,
    max(replied_at) AS last_at,
    min(replied_at) FILTER (error IS NULL) AS sent_at,
    first(error ORDER BY replied_at, reply_id) AS first_error,
    last(error ORDER BY replied_at, reply_id) AS latest_error,
    last(status_code ORDER BY replied_at, reply_id) AS latest_code,
    last(error ORDER BY replied_at, reply_id) FILTER (error IS NOT NULL) AS latest_fault
FROM (SELECT DISTINCT * FROM send_replies)
GROUP BY run_date, cu_id, email
