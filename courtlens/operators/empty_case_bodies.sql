-- Windowed cases with no opinion text.
SELECT fetch_seq, result_pos, source_id, CASE WHEN case_body IS NULL THEN 'missing' ELSE 'empty' END AS kind
FROM windowed
WHERE case_body IS NULL OR case_body = ''
