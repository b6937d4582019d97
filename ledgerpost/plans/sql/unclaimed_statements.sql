SELECT
    path,
    account,
    CASE
        WHEN account NOT IN (SELECT ltrim(cu_id, ' ') FROM accounts) THEN 'no_account'
        WHEN account NOT IN (SELECT ltrim(cu_id, ' ') FROM accounts WHERE p_grp_code = 'ECRE') THEN 'other_group'
        ELSE 'nothing_due'
    END AS reason,
    modification_time,
    length
FROM {{named_files}}
WHERE account NOT IN (SELECT account FROM {{balance_rows}})
