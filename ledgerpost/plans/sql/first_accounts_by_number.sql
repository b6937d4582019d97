SELECT
    row_number() OVER (
        ORDER BY account, cu_id, num NULLS FIRST, bill_name NULLS FIRST, greeting NULLS FIRST, email NULLS FIRST
    )::INTEGER AS position,
    cu_id, num, bill_name, greeting, email, account, balance_due
FROM {{balance_rows}}
QUALIFY position <= 3
