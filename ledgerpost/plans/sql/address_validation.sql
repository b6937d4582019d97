SELECT DISTINCT
    cu_id,
    email,
    CASE
        WHEN coalesce(trim(email, ' '), '') = '' THEN 'absent'
        WHEN regexp_matches(email, '[[:cntrl:]]') THEN 'control'
        WHEN contains(email, ',') OR contains(email, ';') THEN 'multiple'
        WHEN regexp_full_match(trim(email, ' '), '[[:alnum:]._%+''-]+@[[:alnum:]-]+(\.[[:alnum:]-]+)+') THEN 'valid'
        ELSE 'malformed'
    END AS verdict,
    CASE WHEN verdict = 'valid' THEN lower(trim(email, ' ')) END AS clean_email
FROM accounts
