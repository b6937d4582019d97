-- Every changed invoice's open amount is worked out afresh for the end of each day.
WITH states AS (
    SELECT day, inv_id, if(op <> 'D' AND inv_total > inv_paid, inv_total - inv_paid, 0) AS amount
    FROM (SELECT DISTINCT changed_at::DATE AS day FROM inv_changes)
    JOIN inv_changes ON changed_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, inv_id ORDER BY change_id DESC) = 1
),
moves AS (
    SELECT
        day,
        amount - coalesce(unpaid, 0) AS since_start,
        amount - coalesce(lag(amount) OVER (PARTITION BY inv_id ORDER BY day), unpaid, 0) AS that_day
    FROM states
    LEFT JOIN {{open_invoices}} USING (inv_id)
),
days AS (
    SELECT
        day,
        sum(greatest(that_day, 0))::DECIMAL(28, 4) AS added,
        sum(greatest(-that_day, 0))::DECIMAL(28, 4) AS cleared,
        (sum(since_start) + (SELECT coalesce(sum(unpaid), 0) FROM {{open_invoices}}))::DECIMAL(28, 4) AS closing
    FROM moves
    GROUP BY day
)
SELECT day, (closing - added + cleared)::DECIMAL(28, 4) AS opening, added, cleared, closing FROM days
