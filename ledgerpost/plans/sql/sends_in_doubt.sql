SELECT
    log_file, line_no, logged_at, path,
    regexp_extract(path, '[^/\\]*$') AS file_name,
    lead(kind) OVER (PARTITION BY log_file ORDER BY line_no) AS next_kind
FROM {{log_records}}
WHERE kind IN ('start', 'attached', 'missing', 'sent', 'failed')
QUALIFY kind = 'attached' AND (next_kind IS NULL OR next_kind NOT IN ('sent', 'failed'))
