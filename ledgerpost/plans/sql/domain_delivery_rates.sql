SELECT
    date_trunc('month', run_date)::DATE AS month,
    CASE WHEN contains(email, '@') THEN lower(trim(string_split(email, '@')[-1], ' ')) END AS domain,
    count(*) AS messages,
    sum(m.attempts)::BIGINT AS attempts,
    count(sent_at) AS accepted,
    count(*) FILTER (first_error IS NULL) AS accepted_first_try,
    count(sent_at) / count(*) AS acceptance_rate
FROM {{message_states}} AS m
GROUP BY ALL
