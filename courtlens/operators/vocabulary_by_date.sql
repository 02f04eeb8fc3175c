-- Distinct token texts and all tokens per decision date.
SELECT decision_date, CAST(count(DISTINCT t) AS BIGINT) AS n_distinct, CAST(sum(n) AS BIGINT) AS n_tokens
FROM (
    SELECT decision_date, unnest(CASE WHEN len(toks) = 0 THEN [NULL] ELSE toks END) AS t, 0 AS n FROM cases
    UNION ALL
    SELECT decision_date, NULL AS t, len(toks) AS n FROM cases
) AS x
GROUP BY decision_date
