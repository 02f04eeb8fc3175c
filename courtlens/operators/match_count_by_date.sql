-- Per decision date, stored cases whose body contains 'the' (ASCII letters folded).
SELECT decision_date, count(*) AS n_cases,
       count(*) FILTER (WHERE translate(case_body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%the%')
           AS n_matching,
       CAST(count(*) FILTER (WHERE translate(case_body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                              LIKE '%the%') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rate
FROM cases
GROUP BY decision_date
