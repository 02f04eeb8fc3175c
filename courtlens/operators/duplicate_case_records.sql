-- Upstream case ids seen at more than one result position, and whether all copies agree.
SELECT source_id, count(*) AS n_copies, min(fetch_seq) AS first_fetch_seq,
       count(DISTINCT {'n': case_name, 'a': case_name_abbr, 'd': decision_date, 'c': court_abbr, 'b': case_body}) = 1
           AS same_content
FROM flat
WHERE source_id IS NOT NULL
GROUP BY source_id
HAVING count(*) >= 2
