-- What each holder owes in each group. Half cents round to the even cent in `dollars`.
SELECT
    *,
    'invoices/os_' || account || '.pdf' AS path,
    coalesce(greeting, 'None') AS salutation,
    '$' || if(balance_due % 0.02 = 0.005, balance_due - 0.005, balance_due)::DECIMAL(28, 2) AS dollars
FROM (
    SELECT
        p_grp_code, cu_id, num, bill_name, greeting, email,
        ltrim(cu_id, ' ') AS account,
        sum(inv_total)::DECIMAL(28, 4) AS total_billed,
        sum(inv_paid)::DECIMAL(28, 4) AS total_paid,
        sum(unpaid)::DECIMAL(28, 4) AS balance_due,
        count(*) AS invoices,
        max(inv_date) AS newest_invoice
    FROM accounts
    JOIN {{open_invoices}} ON inv_cu_id = cu_id
    GROUP BY ALL
)
