SELECT
    row_number() OVER queue AS position,
    cu_id, num, bill_name, greeting, email, account, balance_due,
    (position + 99) // 100 AS batch_no,
    DATE '2025-05-05' + ((position - 1) // 2000)::INTEGER AS send_date,
    (sum(balance_due) OVER queue)::DECIMAL(28, 4) AS cumulative_due
FROM {{balances_with_files}}
WHERE addressed AND listed
WINDOW queue AS (
    ORDER BY balance_due DESC, cu_id, num NULLS FIRST, bill_name NULLS FIRST, greeting NULLS FIRST, email
)
