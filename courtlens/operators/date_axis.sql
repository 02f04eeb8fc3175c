-- Distinct decision dates in order of their first case.
SELECT decision_date, first_case_id, row_number() OVER (ORDER BY first_case_id) AS axis_pos
FROM (SELECT decision_date, min(case_id) AS first_case_id FROM cases GROUP BY decision_date) AS d
