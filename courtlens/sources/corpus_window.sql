-- Flattened cases of jurisdiction 'us' decided on or after '2016-01-01' (text order).
SELECT fetch_seq, result_pos, jurisdiction, source_id, case_name, case_name_abbr, decision_date, court_abbr, case_body
FROM windowed
