SELECT
    CASE
        WHEN inv_total IS NULL OR inv_paid IS NULL THEN 'null_amount'
        WHEN inv_total = inv_paid THEN 'settled'
        WHEN inv_total < inv_paid THEN 'overpaid'
        WHEN cu_id IS NULL THEN 'no_account'
        WHEN billed_rows = 0 THEN 'other_group'
        ELSE 'billed'
    END AS bucket,
    count(*) AS invoices,
    sum(inv_total - inv_paid)::DECIMAL(28, 4) AS net_amount,
    coalesce(sum((inv_total - inv_paid) * billed_rows) FILTER (inv_total > inv_paid), 0)::DECIMAL(28, 4)
        AS stated_amount
FROM inv_head
LEFT JOIN (
    SELECT cu_id, count(*) FILTER (p_grp_code = 'ECRE') AS billed_rows FROM accounts GROUP BY cu_id
) ON cu_id = inv_cu_id
GROUP BY bucket
