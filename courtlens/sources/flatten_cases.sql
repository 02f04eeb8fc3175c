-- One row per result of each kept, decodable page.
SELECT fetch_seq, result_pos, jurisdiction, source_id, case_name, case_name_abbr, decision_date, court_abbr, case_body
FROM flat
