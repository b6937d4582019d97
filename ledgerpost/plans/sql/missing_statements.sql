SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due,
    path AS expected_path,
    'PDF not found for cu_id ' || account || ': ' || path AS warning
FROM {{balances_with_files}}
WHERE NOT listed
