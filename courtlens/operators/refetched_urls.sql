-- Urls landed more than once, and whether any landing's body differs from the kept one.
SELECT
    url,
    count(DISTINCT fetch_seq) AS n_fetches,
    min(fetch_seq) AS kept_fetch_seq,
    coalesce(
        (count(*) FILTER (WHERE body IS NULL) > 0 AND count(body) > 0) OR min(body) <> max(body),
        false
    ) AS any_body_differs
FROM responses
GROUP BY url
HAVING count(DISTINCT fetch_seq) >= 2
