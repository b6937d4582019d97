SELECT
    cu_id, num, bill_name, greeting, email,
    ltrim(cu_id, ' ') AS account,
    sum(unpaid)::DECIMAL(28, 4) AS balance_due,
    sum(if(cu_id = inv_cu_id AND p_grp_code = 'ECRE', 0, unpaid))::DECIMAL(28, 4) AS loose_only_due
FROM accounts
JOIN {{open_invoices}} ON lower(rtrim(cu_id, ' ')) = lower(rtrim(inv_cu_id, ' '))
WHERE lower(rtrim(p_grp_code, ' ')) = 'ecre'
GROUP BY ALL
