SELECT
    b.cu_id, num, bill_name, greeting, b.email, account, balance_due, path,
    coalesce(attempts, 0) AS failed_attempts,
    sha256(content) AS attachment_sha256
FROM {{balances_with_files}} AS b
LEFT JOIN {{message_states}} AS m ON run_date = DATE '2025-05-05' AND m.cu_id = account AND m.email = b.email
WHERE addressed AND content IS NOT NULL AND coalesce(accepted, 0) = 0
