-- Every 57 bytes, and the rest, make one line.
SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due, path, length,
    (greatest(length, 0) + 2) // 3 * 4 + (greatest(length, 0) + 56) // 57 AS encoded_bytes,
    encoded_bytes > 500000 AS oversize
FROM {{balances_with_files}}
WHERE listed
