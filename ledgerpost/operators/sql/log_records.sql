-- Each distinct log line with its time, level, kind and fields.
WITH cut AS (
    SELECT DISTINCT
        log_file,
        line_no,
        regexp_extract(
            line,
            '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}) - (INFO|WARNING|ERROR) - (.*)$',
            ['time', 'level', 'message']
        ) AS part
    FROM mail_log
),
timed AS (
    SELECT *, if(part.time >= '0001', try_cast(replace(part.time, ',', '.') AS TIMESTAMP), NULL) AS logged_at
    FROM cut
),
sorted AS (
    SELECT
        *,
        part.message AS message,
        CASE
            WHEN logged_at IS NULL THEN 'unparsed'
            WHEN part.message = 'Mail service initialized successfully' THEN 'start'
            WHEN part.message = 'Successfully retrieved customer data from database' THEN 'loaded'
            WHEN starts_with(part.message, 'Database connection error: ') THEN 'source_error'
            WHEN starts_with(part.message, 'Attached PDF: ') THEN 'attached'
            WHEN regexp_full_match(part.message, '(?s)PDF not found for cu_id .*: .*') THEN 'missing'
            WHEN regexp_full_match(part.message, '(?s)Email sent to .* for cu_id .*') THEN 'sent'
            WHEN regexp_full_match(part.message, '(?s)Failed to send email to .* for cu_id .*: .*') THEN 'failed'
            ELSE 'other'
        END AS kind
    FROM timed
)
SELECT
    log_file, line_no, logged_at, if(kind = 'unparsed', NULL, part.level) AS level, kind,
    CASE kind
        WHEN 'missing' THEN regexp_extract(message, '(?s)^PDF not found for cu_id (.*?): ', 1)
        WHEN 'sent' THEN regexp_extract(message, '(?s)^Email sent to .*? for cu_id (.*)', 1)
        WHEN 'failed' THEN regexp_extract(message, '(?s)^Failed to send email to .*? for cu_id (.*?): ', 1)
    END AS account,
    CASE WHEN kind IN ('sent', 'failed')
        THEN regexp_extract(message, '(?s)^(?:Email sent|Failed to send email) to (.*?) for cu_id ', 1)
    END AS email,
    CASE WHEN kind IN ('attached', 'missing') THEN regexp_extract(message, '(?s): (.*)', 1) END AS path,
    CASE kind
        WHEN 'source_error' THEN regexp_extract(message, '(?s): (.*)', 1)
        WHEN 'failed' THEN regexp_extract(message, '(?s)^Failed to send email to .*? for cu_id .*?: (.*)', 1)
    END AS error
FROM sorted
