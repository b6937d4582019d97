SELECT
    run_date, cu_id, email, attempts, last_at,
    latest_code AS status_code,
    latest_error AS error,
    if(latest_code IN (400, 550) OR attempts >= 4, 'give_up', 'retry') AS action,
    CASE WHEN action = 'retry' THEN last_at + to_minutes([15, 30, 60][attempts]) END AS next_try_at
FROM {{message_states}}
WHERE accepted = 0
