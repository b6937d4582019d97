-- Each account and address that the run reached, and when first.
SELECT cu_id AS account, email, min(replied_at) AS sent_at
FROM send_replies
WHERE run_date = DATE '2025-05-05' AND error IS NULL
GROUP BY ALL
