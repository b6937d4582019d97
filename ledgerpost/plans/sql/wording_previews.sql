SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due,
    'Your Invoice from Acme' AS raw_subject,
    'Dear ' || salutation || E',\n\nPlease find attached your invoice. Your current balance due is '
    || balance_due || E'.\n\nThank you.' AS raw_body,
    'Invoice from Acme' AS mime_subject,
    salutation || E',\n\nPlease find attached your invoice. Your current balance due is '
    || dollars || E'.\n\nThank you,\nAcme Team' AS mime_body,
    'Acme Statement May 5, 2025 – Balance Due ' || dollars AS json_subject,
    '<p>Dear ' || salutation || '</p><p>Your Acme statement balance is <strong>' || dollars
    || '</strong>. Please see your invoice attached.</p>' AS json_body,
    'os_' || account || '.pdf' AS mime_attachment,
    'Statement_' || account || '.pdf' AS json_attachment
FROM {{balance_rows}}
