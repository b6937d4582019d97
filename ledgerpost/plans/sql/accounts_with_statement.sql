SELECT cu_id, num, bill_name, greeting, email, account, balance_due, path
FROM {{balances_with_files}}
WHERE listed
