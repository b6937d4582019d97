WITH placed AS (
    SELECT error, time_bucket(INTERVAL 5 MINUTE, replied_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM send_replies)
)
SELECT
    window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS replies,
    count(error) AS failures,
    replies >= 5 AND failures >= replies / 2 AS alert
FROM placed
GROUP BY window_start
