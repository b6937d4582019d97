-- The files that are named for an account.
SELECT *, regexp_extract(path, '^invoices/os_([^/]+)\.pdf$', 1) AS account
FROM statement_files
WHERE regexp_full_match(path, 'invoices/os_[^/]+\.pdf')
