SELECT cu_id, num, bill_name, greeting, email, account, total_billed, total_paid, balance_due
FROM {{balance_rows}}
