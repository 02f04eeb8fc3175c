-- Logged prompt lines parsed into command, action and the words each uses.
WITH toks AS (
    SELECT line_id, session_id, entered_at,
           coalesce(regexp_extract_all(line, '[^\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), []) AS t
    FROM prompt_lines
)
SELECT line_id, session_id, entered_at, t[1] AS command,
       CASE WHEN t[1] IN ('exit', 'help', 'all_cases') THEN t[1]
            WHEN t[1] IN ('cases_matching', 'map_matching', 'time_plot') AND len(t) >= 2 THEN t[1]
            WHEN t[1] IN ('cases_matching', 'map_matching', 'time_plot') THEN 'usage_error'
            ELSE 'invalid' END AS action,
       CASE WHEN t[1] IN ('cases_matching', 'map_matching') AND len(t) >= 2 THEN [t[2]]
            WHEN t[1] = 'time_plot' AND len(t) >= 2 THEN t[2:]
            ELSE [] END AS words
FROM toks
