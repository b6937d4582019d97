WITH billed AS (
    SELECT
        earlier.inv_cu_id AS cu_id,
        earlier.inv_cu_id IN (
            SELECT a.cu_id
            FROM accounts AS a
            JOIN send_replies AS r ON r.cu_id = ltrim(a.cu_id, ' ') AND r.email = a.email
            WHERE run_date = DATE '2025-05-05' AND error IS NULL AND r.email <> 'trial@acme.example'
        ) AS mailed,
        unpaid,
        if(later.inv_cu_id = earlier.inv_cu_id, later.inv_paid - earlier.inv_paid, NULL) AS payment
    FROM {{open_invoices}} AS earlier
    LEFT JOIN {{changed_invoices}} AS later USING (inv_id)
    WHERE earlier.inv_cu_id IN (SELECT cu_id FROM accounts WHERE p_grp_code = 'ECRE')
)
SELECT
    mailed,
    count(DISTINCT cu_id) AS accounts,
    count(DISTINCT cu_id) FILTER (payment > 0) AS paying_accounts,
    sum(unpaid)::DECIMAL(28, 4) AS due,
    sum(if(payment > 0, least(payment, unpaid), 0))::DECIMAL(28, 4) AS collected,
    collected::DOUBLE / due::DOUBLE AS collection_rate
FROM billed
GROUP BY mailed
