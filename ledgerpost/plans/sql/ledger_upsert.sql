SELECT inv_id, inv_cu_id, inv_date, inv_total, inv_paid, last_change_id FROM {{changed_invoices}}
