-- Shared steps: earliest landing per url, decodable pages, one row per result,
-- the default corpus window, and case ids in (fetch_seq, result_pos) order.
kept AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetch_seq) AS rn FROM responses) AS r
    WHERE rn = 1
),
good AS (
    SELECT * FROM kept
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
elems AS (
    SELECT fetch_seq, jurisdiction,
           unnest(json_extract(body, '$.results[*]')) AS elem,
           unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS result_pos
    FROM good
),
flat AS (
    SELECT
        fetch_seq,
        CAST(result_pos AS INTEGER) AS result_pos,
        jurisdiction,
        TRY_CAST(json_extract(elem, '$.id') AS BIGINT) AS source_id,
        json_extract_string(elem, '$.name') AS case_name,
        json_extract_string(elem, '$.name_abbreviation') AS case_name_abbr,
        json_extract_string(elem, '$.decision_date') AS decision_date,
        json_extract_string(elem, '$.court.name_abbreviation') AS court_abbr,
        CASE WHEN json_type(elem, '$.casebody.data.opinions') = 'ARRAY'
              AND len(list_filter(json_extract_string(elem, '$.casebody.data.opinions[*].text'), lambda t: t IS NULL)) = 0
              AND len(json_extract(elem, '$.casebody.data.opinions[*].text')) = json_array_length(elem, '$.casebody.data.opinions')
             THEN array_to_string(json_extract_string(elem, '$.casebody.data.opinions[*].text'), '') END AS case_body
    FROM elems
),
windowed AS (
    SELECT * FROM flat
    WHERE jurisdiction = 'us' AND decision_date IS NOT NULL AND decision_date >= '2016-01-01'
),
cases AS (
    SELECT row_number() OVER (ORDER BY fetch_seq, result_pos) AS case_id, decision_date, case_body,
           coalesce(regexp_extract_all(case_body, '[^\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), []) AS toks
    FROM windowed
)
