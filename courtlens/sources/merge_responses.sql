-- Earliest stored landing per url (fetched before the cutoff), else earliest batch landing.
SELECT url, body, fetch_seq, page_no, jurisdiction, fetched_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY url
        ORDER BY CASE WHEN fetched_at >= TIMESTAMPTZ '2018-11-15 00:00:00+00' THEN 1 ELSE 0 END, fetch_seq
    ) AS rn
    FROM responses
) AS r
WHERE rn = 1
