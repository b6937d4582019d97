WITH deliveries AS (
    SELECT account, email, logged_at AS notice_at FROM {{log_records}} WHERE kind = 'sent'
    UNION
    SELECT cu_id, email, replied_at FROM send_replies WHERE error IS NULL
),
notices AS (
    SELECT DISTINCT a.cu_id, notice_at
    FROM deliveries AS d
    JOIN accounts AS a ON ltrim(a.cu_id, ' ') = d.account AND a.email = d.email
    WHERE d.email <> 'trial@acme.example'
)
SELECT
    inv_id, inv_cu_id, inv_date,
    unpaid::DECIMAL(28, 4) AS open_amount,
    count(DISTINCT date_trunc('month', notice_at)) AS notice_months,
    min(notice_at) AS first_notice_at,
    max(notice_at) AS last_notice_at
FROM {{open_invoices}}
LEFT JOIN notices ON cu_id = inv_cu_id AND notice_at > inv_date
GROUP BY ALL
