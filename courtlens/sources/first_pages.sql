-- Earliest landing of each url, kept when its crawl position is below 25.
SELECT url, fetch_seq, page_no, jurisdiction, fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetch_seq) AS rn
    FROM responses
) AS ranked
WHERE rn = 1 AND page_no < 25
