SELECT
    status,
    DATE '2025-05-05' AS run_date,
    count(cu_id) AS accounts,
    coalesce(sum(balance_due), 0)::DECIMAL(28, 4) AS balance_total,
    coalesce(sum(length), 0)::BIGINT AS attachment_bytes
FROM (VALUES ('ready'), ('missing'), ('failed')) AS statuses (status)
LEFT JOIN {{balances_with_files}} ON multipart_status = status
GROUP BY status
