-- Texts are one edit apart when cutting out at most one character at the same place makes them equal.
WITH addresses AS (
    SELECT DISTINCT cu_id, email, lower(trim(split_part(email, '@', 2), ' ')) AS domain
    FROM accounts
    WHERE len(string_split(email, '@')) = 2
),
sizes AS (SELECT domain, count(DISTINCT cu_id) AS domain_accounts FROM addresses GROUP BY domain),
common AS (
    SELECT domain AS suggested_domain, domain_accounts AS suggested_accounts
    FROM sizes
    ORDER BY domain_accounts DESC, domain
    LIMIT 10
)
SELECT cu_id, email, domain, suggested_domain, domain_accounts, suggested_accounts
FROM addresses
JOIN sizes USING (domain)
JOIN common ON suggested_accounts >= 5 * domain_accounts
WHERE domain NOT IN (SELECT suggested_domain FROM common)
    AND list_bool_or(list_transform(
        range(len(domain) + 1),
        lambda place: list_has_any(
            [domain, left(domain, place) || substr(domain, place + 2)],
            [suggested_domain, left(suggested_domain, place) || substr(suggested_domain, place + 2)]
        )
    ))
QUALIFY row_number() OVER (PARTITION BY cu_id, email ORDER BY suggested_accounts DESC, suggested_domain) = 1
