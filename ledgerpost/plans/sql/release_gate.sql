-- Bytes are searched as pairs of hex digits; 29 is the closing parenthesis.
WITH queued AS (
    SELECT
        *,
        regexp_extract_all(hex(content), '^(?:..)*?' || hex('/Title (Statement ') || '((?:..)*?)29', 1)[1] AS title
    FROM {{balances_with_files}}
    WHERE multipart_status = 'ready'
)
SELECT
    cu_id, num, bill_name, greeting, email, account,
    CASE
        WHEN try(decode(unhex(title))) <> account THEN 'misfiled'
        WHEN NOT starts_with(hex(content), hex('%PDF-')) THEN 'quarantined'
        WHEN NOT regexp_matches(right(hex(content), 2048), '^(..)*' || hex('%%EOF')) THEN 'quarantined'
        WHEN length > 370128 THEN 'oversize'
        WHEN trim(email, ' ') = '' THEN 'no_address'
        WHEN lower(trim(email, ' ')) IN (SELECT address FROM {{address_suppression_list}}) THEN 'suppressed'
        WHEN EXISTS (FROM {{accepted_mails}} AS m WHERE m.account = queued.account AND m.email = queued.email)
            THEN 'already_accepted'
        WHEN NOT EXISTS (FROM {{changed_invoices}} WHERE inv_cu_id = cu_id AND inv_total > inv_paid) THEN 'withdrawn'
        ELSE 'release'
    END AS decision
FROM queued
