-- Tokens and characters of each stored case body.
SELECT case_id, CAST(len(toks) AS BIGINT) AS n_tokens, CAST(length(case_body) AS BIGINT) AS n_chars
FROM cases
