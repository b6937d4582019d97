SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due, path,
    modification_time AS arrived_at,
    'Acme Statement May 5, 2025 – Balance Due ' || dollars AS subject,
    base64(content) AS attachment
FROM {{balances_with_files}}
WHERE addressed AND content IS NOT NULL
