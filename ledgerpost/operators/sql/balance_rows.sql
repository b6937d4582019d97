-- What each holder of the billed group owes.
SELECT * FROM {{balance_rows_by_group}} WHERE p_grp_code = 'ECRE'
