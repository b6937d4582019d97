SELECT
    run_date, cu_id, email,
    if(accepted > 0, 'sent', 'failed') AS status,
    attempts, accepted, first_at, last_at, sent_at,
    latest_fault AS last_error
FROM {{message_states}}
