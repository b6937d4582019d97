-- The invoices after the whole change feed.
WITH latest AS (
    SELECT * FROM inv_changes QUALIFY row_number() OVER (PARTITION BY inv_id ORDER BY change_id DESC) = 1
)
SELECT inv_id, inv_cu_id, inv_date, inv_total, inv_paid, change_id AS last_change_id
FROM latest
WHERE op <> 'D'
UNION ALL
SELECT inv_id, inv_cu_id, inv_date, inv_total, inv_paid, NULL
FROM inv_head
WHERE inv_id NOT IN (SELECT inv_id FROM latest)
