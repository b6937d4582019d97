SELECT
    inv_cu_id AS cu_id,
    sum(if(days <= 30, unpaid, 0))::DECIMAL(28, 4) AS due_0_30,
    sum(if(days > 30 AND days <= 60, unpaid, 0))::DECIMAL(28, 4) AS due_31_60,
    sum(if(days > 60 AND days <= 90, unpaid, 0))::DECIMAL(28, 4) AS due_61_90,
    sum(if(days > 90, unpaid, 0))::DECIMAL(28, 4) AS due_over_90,
    sum(if(days IS NULL, unpaid, 0))::DECIMAL(28, 4) AS due_undated,
    sum(unpaid)::DECIMAL(28, 4) AS balance_due,
    min(inv_date) AS oldest_invoice
FROM (SELECT *, DATE '2025-05-05' - inv_date::DATE AS days FROM {{open_invoices}})
WHERE inv_cu_id IN (SELECT cu_id FROM accounts WHERE p_grp_code = 'ECRE')
GROUP BY inv_cu_id
