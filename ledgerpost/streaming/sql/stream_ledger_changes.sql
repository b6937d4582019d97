SELECT inv_cu_id, count(*) AS open_invoices, sum(inv_total - inv_paid)::DECIMAL(28, 4) AS open_amount
FROM {{changed_invoices}}
WHERE inv_total > inv_paid AND inv_cu_id IS NOT NULL
GROUP BY inv_cu_id
