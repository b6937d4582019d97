SELECT
    cu_id, path, modification_time,
    count(*) AS newer_invoices,
    sum(unpaid)::DECIMAL(28, 4) AS newer_amount,
    max(inv_date) AS newest_invoice,
    (DATE '2025-05-05' - modification_time::DATE)::INTEGER AS age_days
FROM (SELECT DISTINCT cu_id FROM accounts WHERE p_grp_code = 'ECRE')
JOIN statement_files ON path = 'invoices/os_' || ltrim(cu_id, ' ') || '.pdf'
JOIN {{open_invoices}} ON inv_cu_id = cu_id AND inv_date > modification_time
GROUP BY ALL
