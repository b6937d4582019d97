WITH judged AS (
    SELECT
        p_grp_code,
        balance_due AS due,
        CASE
            WHEN coalesce(email, '') = '' THEN 'skipped'
            WHEN length IS NULL THEN 'missing'
            ELSE 'sendable'
        END AS status
    FROM {{balance_rows_by_group}}
    LEFT JOIN statement_files USING (path)
)
SELECT
    grouping(p_grp_code) = 1 AS is_total,
    p_grp_code,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'missing') AS missing,
    count(*) FILTER (status = 'sendable') AS sendable,
    sum(due)::DECIMAL(28, 4) AS balance_due,
    sum(if(status = 'sendable', due, 0))::DECIMAL(28, 4) AS sendable_due,
    sendable_due::DOUBLE / balance_due::DOUBLE AS coverage
FROM judged
GROUP BY ROLLUP (p_grp_code)
HAVING count(*) > 0
