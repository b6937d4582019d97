SELECT
    path,
    string_split(path, '/')[-1] AS file_name,
    base64(content) AS flat,
    regexp_replace(flat, '(.{1,76})', '\1' || chr(10), 'g') AS wrapped,
    translate(flat, '+/', '-_') AS url_safe
FROM statement_files
