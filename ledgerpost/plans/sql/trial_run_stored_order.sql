SELECT
    position, cu_id, num, bill_name, greeting, email, account, balance_due,
    'trial@acme.example' AS recipient,
    CASE WHEN path IS NULL THEN 'missing' WHEN content IS NULL THEN 'failed' ELSE 'ready' END AS status,
    '$' || if(balance_due % 0.02 = 0.005, balance_due - 0.005, balance_due)::DECIMAL(28, 2) AS amount
FROM {{first_accounts_by_stored_id}}
LEFT JOIN statement_files ON path = 'invoices/os_' || account || '.pdf'
