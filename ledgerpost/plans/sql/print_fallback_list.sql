WITH latest AS (
    SELECT *
    FROM send_replies
    QUALIFY row_number() OVER (PARTITION BY cu_id, email ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT
    b.cu_id, num, bill_name, greeting, b.email, account, balance_due,
    CASE
        WHEN coalesce(trim(b.email, ' '), '') = '' THEN 'no_address'
        WHEN error IS NOT NULL AND status_code IN (400, 550) THEN 'refused'
    END AS reason,
    CASE WHEN reason = 'refused' THEN replied_at END AS refused_at,
    CASE WHEN listed THEN b.path END AS path
FROM {{balances_with_files}} AS b
LEFT JOIN latest ON latest.cu_id = account AND latest.email = b.email
WHERE reason IS NOT NULL
