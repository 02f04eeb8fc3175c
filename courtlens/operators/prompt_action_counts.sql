-- Lines and used words per (session, action) of the prompt log.
WITH toks AS (
    SELECT
        session_id,
        coalesce(regexp_extract_all(line, '[^\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), []) AS t
    FROM prompt_lines
),
parsed AS (
    SELECT
        session_id,
        len(t) AS n,
        CASE
            WHEN t[1] IN ('exit', 'help', 'all_cases') THEN t[1]
            WHEN t[1] IN ('cases_matching', 'map_matching', 'time_plot') AND len(t) >= 2 THEN t[1]
            WHEN t[1] IN ('cases_matching', 'map_matching', 'time_plot') THEN 'usage_error'
            ELSE 'invalid'
        END AS action
    FROM toks
)
SELECT
    session_id,
    action,
    count(*) AS n_lines,
    CAST(sum(CASE WHEN action IN ('cases_matching', 'map_matching') THEN 1
                  WHEN action = 'time_plot' THEN n - 1 ELSE 0 END) AS BIGINT) AS n_words
FROM parsed
GROUP BY session_id, action
