WITH repeated AS (
    SELECT cu_id, sum(copies)::BIGINT AS account_rows, count(*) AS variants, max(copies) AS most
    FROM (SELECT *, count(*) AS copies FROM accounts WHERE p_grp_code = 'ECRE' GROUP BY ALL)
    GROUP BY cu_id
    HAVING account_rows > 1
)
SELECT
    cu_id, account_rows, variants,
    coalesce(open_amount, 0)::DECIMAL(28, 4) AS true_due,
    (true_due * most)::DECIMAL(28, 4) AS highest_stated,
    (true_due * (account_rows - 1))::DECIMAL(28, 4) AS overstated
FROM repeated
LEFT JOIN {{open_totals}} USING (cu_id)
