WITH orphans AS (
    SELECT inv_cu_id, count(*) AS invoices, sum(unpaid)::DECIMAL(28, 4) AS open_amount
    FROM {{open_invoices}}
    ANTI JOIN accounts ON cu_id = inv_cu_id
    GROUP BY inv_cu_id
)
SELECT
    inv_cu_id, invoices, open_amount,
    count(DISTINCT cu_id) AS candidates,
    CASE WHEN count(DISTINCT cu_id) = 1 THEN min(cu_id) END AS suggested_cu_id
FROM orphans
LEFT JOIN accounts ON lower(trim(cu_id, ' ')) = lower(trim(inv_cu_id, ' '))
GROUP BY ALL
