WITH later AS (
    SELECT inv_cu_id AS cu_id, sum(inv_total - inv_paid) AS later_amount
    FROM {{changed_invoices}}
    WHERE inv_total > inv_paid AND inv_cu_id IS NOT NULL
    GROUP BY inv_cu_id
)
SELECT
    cu_id AS inv_cu_id,
    coalesce(open_amount, 0)::DECIMAL(28, 4) AS balance_before,
    coalesce(later_amount, 0)::DECIMAL(28, 4) AS balance_after,
    (balance_after - balance_before)::DECIMAL(28, 4) AS movement,
    CASE
        WHEN balance_before = 0 THEN 'new_debt'
        WHEN balance_after = 0 THEN 'cleared'
        WHEN movement > 0 THEN 'up'
        ELSE 'down'
    END AS kind
FROM {{open_totals}}
FULL JOIN later USING (cu_id)
WHERE movement <> 0
