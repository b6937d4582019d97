WITH ledgers AS (
    SELECT 'queued' AS run, inv_cu_id, inv_total, inv_paid FROM inv_head
    UNION ALL
    SELECT 'current', inv_cu_id, inv_total, inv_paid FROM {{changed_invoices}}
),
dues AS (
    SELECT
        cu_id, num, bill_name, greeting, email,
        ltrim(cu_id, ' ') AS account,
        (sum(inv_total::DECIMAL(28, 4) - inv_paid) FILTER (run = 'queued'))::DECIMAL(28, 4) AS queued_due,
        (sum(inv_total::DECIMAL(28, 4) - inv_paid) FILTER (run = 'current'))::DECIMAL(28, 4) AS current_due
    FROM accounts
    JOIN ledgers ON inv_cu_id = cu_id AND inv_total > inv_paid
    JOIN statement_files ON path = 'invoices/os_' || ltrim(cu_id, ' ') || '.pdf' AND content IS NOT NULL
    WHERE p_grp_code = 'ECRE' AND regexp_full_match(email, '[ -~]+')
    GROUP BY ALL
)
SELECT
    dues.*,
    CASE
        WHEN sent_at IS NOT NULL THEN 'already_sent'
        WHEN current_due IS NULL THEN 'withdrawn'
        WHEN queued_due IS NULL THEN 'added'
        WHEN queued_due = current_due THEN 'kept'
        ELSE 'replaced'
    END AS action,
    if(sent_at IS NULL, current_due, NULL) AS waiting_due
FROM dues
LEFT JOIN {{accepted_mails}} USING (account, email)
