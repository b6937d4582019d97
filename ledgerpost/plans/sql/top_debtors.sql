SELECT
    p_grp_code,
    row_number() OVER (PARTITION BY p_grp_code ORDER BY open_amount DESC, cu_id)::INTEGER AS place,
    cu_id, open_invoices, open_amount,
    open_amount::DOUBLE / (sum(open_amount) OVER (PARTITION BY p_grp_code))::DOUBLE AS share
FROM {{group_debts}}
QUALIFY place <= 10
