-- Bytes are searched as pairs of hex digits.
SELECT
    path,
    nullif(regexp_extract(path, '^invoices/os_([^/ ][^/]*)\.pdf$', 1), '') AS account,
    CASE
        WHEN account IS NULL THEN 'misnamed'
        WHEN content IS NULL THEN 'unreadable'
        WHEN octet_length(content) = 0 THEN 'empty'
        WHEN NOT starts_with(hex(content), hex('%PDF-')) THEN 'not_pdf'
        WHEN NOT regexp_matches(right(hex(content), 2048), '^(..)*' || hex('%%EOF')) THEN 'truncated'
        ELSE 'ok'
    END AS verdict,
    octet_length(content) AS bytes
FROM statement_files
