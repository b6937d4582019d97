SELECT
    inv_cu_id AS cu_id,
    (sum(inv_total - inv_paid) FILTER (inv_total > inv_paid))::DECIMAL(28, 4) AS gross_due,
    (sum(inv_paid - inv_total) FILTER (inv_paid > inv_total))::DECIMAL(28, 4) AS credit,
    count(*) FILTER (inv_paid > inv_total) AS credit_invoices,
    (gross_due - credit)::DECIMAL(28, 4) AS net_due,
    net_due <= 0 AS covered
FROM inv_head
WHERE inv_cu_id IN (SELECT cu_id FROM accounts WHERE p_grp_code = 'ECRE')
GROUP BY inv_cu_id
HAVING gross_due > 0 AND credit > 0
