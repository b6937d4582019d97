SELECT
    DATE '2025-05-05' AS run_date, account, email, sent_at,
    CASE
        WHEN path IS NULL THEN 'missing'
        WHEN modification_time > sent_at THEN 'overwritten'
        WHEN content IS NULL THEN 'unreadable'
        ELSE 'archived'
    END AS status,
    if(status = 'archived', octet_length(content), NULL) AS bytes,
    if(status = 'archived', sha256(content), NULL) AS sha256
FROM {{accepted_mails}}
LEFT JOIN statement_files ON path = 'invoices/os_' || account || '.pdf'
WHERE email <> 'trial@acme.example'
