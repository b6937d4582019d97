WITH holders AS (FROM {{balances_with_files}}),
replies AS (
    SELECT DISTINCT r.*, path, strftime(replied_at, '%Y-%m-%d %H:%M:%S,%g') AS stamp
    FROM send_replies AS r
    JOIN holders AS h ON h.account = r.cu_id AND h.email = r.email AND listed
    WHERE run_date = DATE '2025-05-05'
),
records (section, account, replied_at, reply_id, step, stamp, text) AS (
    SELECT 0, NULL, NULL, NULL, 0, NULL, 'INFO - Mail service initialized successfully'
    UNION ALL
    SELECT 0, NULL, NULL, NULL, 1, NULL, 'INFO - Successfully retrieved customer data from database'
    UNION ALL
    SELECT 1, account, NULL, NULL, row_number() OVER (), NULL,
        'WARNING - PDF not found for cu_id ' || account || ': ' || path
    FROM holders
    WHERE NOT listed
    UNION ALL
    SELECT 2, NULL, replied_at, reply_id, 0, stamp, 'INFO - Attached PDF: ' || path FROM replies
    UNION ALL
    SELECT 2, NULL, replied_at, reply_id, 1, stamp, coalesce(
        'ERROR - Failed to send email to ' || email || ' for cu_id ' || cu_id || ': ' || error,
        'INFO - Email sent to ' || email || ' for cu_id ' || cu_id
    )
    FROM replies
),
split AS (
    SELECT *, string_split(coalesce(stamp, '2025-05-05 06:00:00,000') || ' - ' || text, chr(10)) AS lines FROM records
)
SELECT
    'logs/main/email_log_20250505.txt' AS log_file,
    (row_number() OVER (ORDER BY section, account, replied_at, reply_id, step, place))::INT AS line_no,
    line
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
