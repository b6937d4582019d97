-- The open invoices of each billed id, counted and summed.
SELECT inv_cu_id AS cu_id, count(*) AS open_invoices, sum(unpaid)::DECIMAL(28, 4) AS open_amount
FROM {{open_invoices}}
WHERE inv_cu_id IS NOT NULL
GROUP BY inv_cu_id
