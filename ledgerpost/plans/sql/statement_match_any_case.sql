SELECT
    cu_id, num, bill_name, greeting, email, account, balance_due,
    count(f.path) OVER holder AS candidates,
    f.path,
    length,
    f.path = b.path AS exact_name
FROM {{balance_rows}} AS b
LEFT JOIN statement_files AS f ON lower(f.path) = lower(b.path)
WINDOW holder AS (PARTITION BY cu_id, num, bill_name, greeting, email)
QUALIFY row_number() OVER (holder ORDER BY f.path = b.path DESC, modification_time DESC, f.path) = 1
