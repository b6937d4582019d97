SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due, path, length,
    salutation || E',\n\nPlease find attached your invoice. Your current balance due is '
    || dollars || E'.\n\nThank you,\nAcme Team' AS body,
    base64(content) AS attachment
FROM {{balances_with_files}}
WHERE content IS NOT NULL
