SELECT
    b.cu_id, num, bill_name, greeting, b.email, account, balance_due,
    CASE
        WHEN NOT addressed THEN 'skipped'
        WHEN NOT listed THEN 'missing'
        WHEN accepted > 0 THEN 'sent'
        WHEN accepted = 0 THEN 'failed'
        ELSE 'pending'
    END AS status,
    coalesce(m.attempts, 0) AS attempts,
    CASE WHEN status = 'failed' THEN latest_error END AS error,
    CASE status WHEN 'sent' THEN 'INFO' WHEN 'missing' THEN 'WARNING' WHEN 'failed' THEN 'ERROR' END AS level
FROM {{balances_with_files}} AS b
LEFT JOIN {{message_states}} AS m ON run_date = DATE '2025-05-05' AND m.cu_id = account AND m.email = b.email
