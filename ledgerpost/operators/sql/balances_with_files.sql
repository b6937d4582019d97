-- Each balance row with its statement file, if one is listed.
SELECT
    *,
    length IS NOT NULL AS listed,
    coalesce(email, '') <> '' AS addressed,
    CASE
        WHEN length IS NULL THEN 'missing'
        WHEN content IS NOT NULL AND regexp_full_match(email, '[ -~]+') THEN 'ready'
        ELSE 'failed'
    END AS multipart_status,
    CASE WHEN length IS NULL THEN 'missing' WHEN content IS NULL THEN 'failed' ELSE 'ready' END AS file_status
FROM {{balance_rows}}
LEFT JOIN statement_files USING (path)
