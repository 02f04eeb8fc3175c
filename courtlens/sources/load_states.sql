-- The stored states table: numeric id and the six kept sheet fields, copied exactly.
SELECT
    CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS state_id,
    name AS state_name,
    abbreviation AS state_abbr,
    assoc_press,
    census_region_name AS census_region,
    census_division_name AS census_division,
    circuit_court AS circuit
FROM state_sheet
