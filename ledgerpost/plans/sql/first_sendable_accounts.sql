SELECT * FROM {{first_accounts_by_stored_id}} WHERE email <> '' AND balance_due > 0
