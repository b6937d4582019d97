WITH checked AS (
    SELECT
        inv_head.*,
        list_filter([
            CASE
                WHEN coalesce(trim(inv_cu_id, ' '), '') = '' THEN 'no_account_id'
                WHEN cu_id IS NULL THEN 'unknown_account'
            END,
            CASE WHEN inv_total IS NULL OR inv_paid IS NULL THEN 'null_amount' END,
            CASE WHEN inv_total < 0 OR inv_paid < 0 THEN 'negative_amount' END,
            CASE WHEN inv_date IS NULL THEN 'no_date' WHEN inv_date >= DATE '2025-05-06' THEN 'future_date' END
        ], lambda problem: problem IS NOT NULL) AS problems
    FROM inv_head
    LEFT JOIN (SELECT DISTINCT cu_id FROM accounts) ON cu_id = inv_cu_id
)
SELECT * FROM checked WHERE len(problems) > 0
