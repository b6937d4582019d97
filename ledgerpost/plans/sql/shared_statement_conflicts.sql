SELECT
    account,
    path,
    count(*) AS balance_rows,
    count(DISTINCT cu_id) AS stored_ids,
    list_sort(list_distinct(list(nullif(lower(trim(email, ' ')), '')))) AS addresses
FROM {{balances_with_files}}
WHERE listed
GROUP BY account, path
HAVING stored_ids > 1 OR len(addresses) > 1
