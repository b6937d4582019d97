SELECT cu_id, num, bill_name, greeting, email, account, balance_due, invoices, newest_invoice
FROM {{balance_rows}}
