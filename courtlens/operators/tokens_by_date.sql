-- Cases and whitespace tokens per exact decision-date text over all stored cases.
SELECT decision_date, count(*) AS n_cases, CAST(sum(len(toks)) AS BIGINT) AS n_tokens
FROM cases
GROUP BY decision_date
