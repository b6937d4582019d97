SELECT
    inv_id, cu_id, ltrim(cu_id, ' ') AS account, bill_name, email, inv_date, inv_total, inv_paid,
    unpaid::DECIMAL(28, 4) AS open_amount
FROM {{open_invoices}}
JOIN accounts ON cu_id = inv_cu_id
WHERE p_grp_code = 'ECRE'
