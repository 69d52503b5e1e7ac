SELECT * EXCLUDE (envelope),
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status >= 400 THEN 'http_error'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN coalesce(json_type(envelope, '$.data'), 'ARRAY') <> 'ARRAY' THEN 'bad_body'
        ELSE 'good'
    END AS verdict,
    if(verdict = 'good', json_extract(envelope, '$.data[*]'), []) AS records
FROM (SELECT *, try_cast(body AS JSON) AS envelope FROM api_responses)
