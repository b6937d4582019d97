SELECT DISTINCT
    reply_id,
    run_date,
    strftime(run_date, 'email_log_%Y%m%d.txt') AS log_name,
    if(error IS NULL, 'INFO', 'ERROR') AS level,
    strftime(replied_at, '%Y-%m-%d %H:%M:%S,%g') || ' - ' || level || ' - ' || if(
        error IS NULL,
        'Email sent to ' || email || ' for cu_id ' || cu_id,
        'Failed to send email to ' || email || ' for cu_id ' || cu_id || ': ' || error
    ) AS line
FROM send_replies
