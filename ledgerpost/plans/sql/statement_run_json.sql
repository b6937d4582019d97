-- All columns but the mail, whose field order is free.
SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due,
    if(addressed, file_status, 'skipped') AS status,
    CASE WHEN status = 'ready' THEN 'Acme Statement May 5, 2025 – Balance Due ' || dollars END AS subject,
    CASE WHEN status = 'ready' THEN
        '<p>Dear ' || salutation || '</p><p>Your Acme statement balance is <strong>' || dollars
        || '</strong>. Please see your invoice attached.</p>'
    END AS html,
    CASE WHEN status = 'ready' THEN sha256(content) END AS attachment_sha256
FROM {{balances_with_files}}
