WITH stamped AS (
    SELECT *, regexp_extract(log_file, 'email_log_(\d{8})\.txt$', 1) AS stamp FROM {{log_records}}
)
SELECT
    log_file,
    line_no,
    if(stamp >= '0001', try_cast(stamp[1:4] || '-' || stamp[5:6] || '-' || stamp[7:8] AS DATE), NULL) AS run_date,
    logged_at, level, kind, account, email, path, error
FROM stamped
