-- Bytes are searched as pairs of hex digits; 29 is the closing parenthesis.
WITH titled AS (
    SELECT
        path,
        account,
        regexp_extract_all(hex(content), '^(?:..)*?' || hex('/Title (Statement ') || '((?:..)*?)29', 1)[1] AS title
    FROM {{named_files}}
),
printed AS (SELECT path, account, try(decode(unhex(title))) AS printed_account FROM titled)
SELECT *, printed_account IN (SELECT ltrim(cu_id, ' ') FROM accounts) AS printed_known
FROM printed
WHERE printed_account <> account
