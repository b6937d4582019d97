SELECT
    inv_id,
    min(inv_id) OVER same AS original_inv_id,
    inv_cu_id, inv_date, inv_total,
    count(*) OVER same AS copies,
    if(inv_total > inv_paid, inv_total - inv_paid, 0)::DECIMAL(28, 4) AS open_amount
FROM inv_head
WHERE inv_cu_id IS NOT NULL AND inv_date IS NOT NULL AND inv_total > 0
WINDOW same AS (PARTITION BY inv_cu_id, inv_date, inv_total)
QUALIFY inv_id <> original_inv_id
