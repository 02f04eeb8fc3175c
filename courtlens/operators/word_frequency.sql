-- Frequency of 'the', 'women' and 'has' (positions 0, 1, 2) per decision date, dense.
SELECT w.word_pos, w.word, d.decision_date,
       CASE WHEN d.n_tokens = 0 THEN NULL
            ELSE CAST(d.counts[w.word_pos + 1] AS DOUBLE) / CAST(d.n_tokens AS DOUBLE) END AS frequency
FROM (
    SELECT decision_date, sum(len(toks)) AS n_tokens,
           [sum(len(list_filter(toks, lambda t: t = 'the'))),
            sum(len(list_filter(toks, lambda t: t = 'women'))),
            sum(len(list_filter(toks, lambda t: t = 'has')))] AS counts
    FROM cases
    GROUP BY decision_date
) AS d
CROSS JOIN (VALUES (0, 'the'), (1, 'women'), (2, 'has')) AS w(word_pos, word)
