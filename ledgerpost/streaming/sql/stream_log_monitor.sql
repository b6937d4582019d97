SELECT
    log_file,
    count(*) FILTER (kind = 'start') AS runs,
    count(*) FILTER (kind = 'sent') AS sent,
    count(*) FILTER (level = 'WARNING') AS warnings,
    count(*) FILTER (level = 'ERROR') AS errors,
    count(*) FILTER (kind = 'unparsed') AS unparsed,
    max(line_no) AS last_line_no,
    max(logged_at) AS last_logged_at
FROM {{log_records}}
GROUP BY log_file
