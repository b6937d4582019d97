SELECT
    p_grp_code,
    row_number() OVER (PARTITION BY p_grp_code ORDER BY sha256('2025-05-05|' || cu_id))::INTEGER AS pick,
    cu_id, path, open_amount,
    count(*) OVER (PARTITION BY p_grp_code) AS candidates
FROM (SELECT DISTINCT p_grp_code, cu_id FROM accounts WHERE email <> '')
JOIN {{open_totals}} USING (cu_id)
JOIN statement_files ON path = 'invoices/os_' || ltrim(cu_id, ' ') || '.pdf'
QUALIFY pick <= 20
