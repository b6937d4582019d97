-- A template is cut into placeholders and single characters, and each piece is replaced on its own.
WITH billed AS (
    SELECT
        *,
        CASE
            WHEN coalesce(email, '') = '' THEN 'skipped'
            WHEN length IS NULL THEN 'missing'
            WHEN content IS NULL THEN 'failed'
            ELSE 'ready'
        END AS status,
        list_transform([subject_template, body_template], lambda template: list_transform(
            regexp_extract_all(template, '(?s)\{greeting\}|\{account\}|\{balance\}|.'),
            lambda piece: CASE piece
                WHEN '{greeting}' THEN salutation WHEN '{account}' THEN account WHEN '{balance}' THEN dollars
                ELSE piece
            END
        )) AS pieces
    FROM {{balance_rows_by_group}}
    JOIN group_settings USING (p_grp_code)
    LEFT JOIN statement_files USING (path)
)
SELECT
    p_grp_code, cu_id, num, bill_name, greeting, email, account, balance_due, sender,
    DATE '2025-04-30' + send_day AS send_date,
    status,
    CASE WHEN status = 'ready' THEN coalesce(array_to_string(pieces[1], ''), '') END AS subject,
    CASE WHEN status = 'ready' THEN coalesce(array_to_string(pieces[2], ''), '') END AS body
FROM billed
