-- Decoded case results per landed jurisdiction, before any window.
SELECT jurisdiction, count(*) AS n_results, count(DISTINCT source_id) AS n_distinct_cases,
       count(DISTINCT fetch_seq) AS n_pages, min(decision_date) AS min_date, max(decision_date) AS max_date
FROM flat
GROUP BY jurisdiction
