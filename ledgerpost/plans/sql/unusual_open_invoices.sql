WITH usual AS (
    SELECT inv_cu_id, count(*) AS history, list(inv_total ORDER BY inv_total)[(count(*) + 1) // 2] AS usual_total
    FROM inv_head
    WHERE inv_total > 0
    GROUP BY inv_cu_id
)
SELECT inv_id, inv_cu_id, inv_total, usual_total, history
FROM {{open_invoices}}
JOIN usual USING (inv_cu_id)
WHERE history >= 5 AND inv_total > 10 * usual_total
