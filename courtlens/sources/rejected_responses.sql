-- Every landing whose body is not a page of case results, with the reason.
SELECT url, fetch_seq, page_no, jurisdiction, fetched_at,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            ELSE 'no_results' END AS reason
FROM responses
WHERE body IS NULL OR NOT json_valid(body) OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY'
