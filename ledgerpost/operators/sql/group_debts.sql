-- The open totals of each distinct group and id.
SELECT *
FROM (SELECT DISTINCT p_grp_code, cu_id FROM accounts)
JOIN {{open_totals}} USING (cu_id)
