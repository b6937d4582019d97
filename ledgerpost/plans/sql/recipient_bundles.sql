WITH placed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY address ORDER BY cu_id, num NULLS FIRST, bill_name NULLS FIRST, greeting NULLS FIRST, email
        ) AS place
    FROM (SELECT *, lower(trim(email, ' ')) AS address FROM {{balances_with_files}})
    WHERE address <> '' AND content IS NOT NULL
),
bundled AS (
    SELECT *, row_number() OVER (PARTITION BY address, bundle_no, path) = 1 AS attaches
    FROM (SELECT *, ((place + 19) // 20)::INTEGER AS bundle_no FROM placed)
)
SELECT
    address,
    bundle_no,
    list(account ORDER BY place) AS accounts,
    sum(balance_due)::DECIMAL(28, 4) AS bundle_due,
    count(DISTINCT path)::INTEGER AS attachments,
    (sum(octet_length(content)) FILTER (attaches))::BIGINT AS attachment_bytes
FROM bundled
GROUP BY address, bundle_no
