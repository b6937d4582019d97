WITH latest AS (
    SELECT *
    FROM inv_changes
    WHERE changed_at < DATE '2025-05-20'
    QUALIFY row_number() OVER (PARTITION BY inv_id ORDER BY change_id DESC) = 1
),
owing AS (
    SELECT
        billed.inv_cu_id AS cu_id,
        count(*) AS invoices,
        sum(if(op IS NULL, unpaid, latest.inv_total - latest.inv_paid))::DECIMAL(28, 4) AS still_due
    FROM {{open_invoices}} AS billed
    LEFT JOIN latest USING (inv_id)
    WHERE op IS NULL OR (op <> 'D' AND latest.inv_cu_id = billed.inv_cu_id AND latest.inv_total > latest.inv_paid)
    GROUP BY billed.inv_cu_id
)
SELECT
    a.cu_id, a.email, min(replied_at) AS sent_at, invoices, still_due,
    'Reminder: $' || if(still_due % 0.02 = 0.005, still_due - 0.005, still_due)::DECIMAL(28, 2) || ' is still due'
        AS subject
FROM accounts AS a
JOIN owing USING (cu_id)
JOIN send_replies AS r ON r.cu_id = ltrim(a.cu_id, ' ') AND r.email = a.email
WHERE run_date = DATE '2025-05-05' AND error IS NULL
GROUP BY ALL
