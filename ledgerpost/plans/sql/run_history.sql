WITH placed AS (
    SELECT *, max(line_no) FILTER (kind = 'start') OVER (PARTITION BY log_file ORDER BY line_no) AS start_line
    FROM {{log_records}}
    WHERE kind <> 'unparsed'
)
SELECT
    log_file,
    start_line,
    first(logged_at ORDER BY line_no) AS started_at,
    last(logged_at ORDER BY line_no) AS ended_at,
    count(*) FILTER (kind = 'sent') AS sent,
    count(*) FILTER (kind = 'failed') AS failed,
    count(*) FILTER (kind = 'missing') AS missing,
    CASE
        WHEN bool_or(kind = 'source_error') THEN 'source_error'
        WHEN last(kind ORDER BY line_no) IN ('start', 'attached') THEN 'interrupted'
        ELSE 'finished'
    END AS outcome
FROM placed
WHERE start_line IS NOT NULL
GROUP BY log_file, start_line
