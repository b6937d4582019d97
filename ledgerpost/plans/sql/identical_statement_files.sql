SELECT
    path,
    sha256(content) AS sha256,
    octet_length(content) AS bytes,
    count(*) OVER (PARTITION BY content) AS copies,
    first_value(path) OVER (PARTITION BY content ORDER BY modification_time, path) AS first_path
FROM statement_files
WHERE octet_length(content) > 0
QUALIFY copies > 1
