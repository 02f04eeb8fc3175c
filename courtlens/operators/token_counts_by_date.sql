-- Every (date, token) pair with its count and share of the date's tokens.
WITH occ AS (SELECT decision_date, unnest(toks) AS token FROM cases),
tot AS (SELECT decision_date, sum(len(toks)) AS n_tokens FROM cases GROUP BY decision_date)
SELECT o.decision_date, o.token, count(*) AS n,
       CAST(count(*) AS DOUBLE) / CAST(any_value(t.n_tokens) AS DOUBLE) AS frequency
FROM occ AS o JOIN tot AS t ON o.decision_date IS NOT DISTINCT FROM t.decision_date
GROUP BY o.decision_date, o.token
