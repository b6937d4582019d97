WITH sent AS (
    SELECT cu_id AS account, email, sent_at FROM {{message_states}} WHERE run_date = DATE '2025-05-05' AND accepted > 0
)
SELECT
    *,
    CASE
        WHEN email = 'trial@acme.example' THEN 'trial'
        WHEN account NOT IN (SELECT ltrim(cu_id, ' ') FROM accounts) THEN 'no_account'
        WHEN EXISTS (FROM accounts WHERE ltrim(cu_id, ' ') = account AND email = sent.email) THEN 'nothing_due'
        ELSE 'other_address'
    END AS reason
FROM sent
ANTI JOIN {{balance_rows_by_group}} USING (account, email)
