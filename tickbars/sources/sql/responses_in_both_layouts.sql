SELECT * EXCLUDE (envelope),
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status >= 400 THEN 'http_error'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN coalesce(json_type(envelope, '$.data'), 'ARRAY') <> 'ARRAY' THEN 'bad_body'
        WHEN coalesce(json_type(envelope, '$.results'), 'ARRAY') <> 'ARRAY' THEN 'bad_body'
        ELSE 'good'
    END AS verdict,
    if(verdict = 'good', json_extract(envelope, '$.data[*]') || [
        json_object(
            'symbol', regexp_replace(request_symbol, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g'),
            'timestamp', strftime(make_timestamp(try_cast(item ->> '$.t' AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S.%fZ'),
            'open', try_cast(item ->> '$.o' AS DOUBLE),
            'high', try_cast(item ->> '$.h' AS DOUBLE),
            'low', try_cast(item ->> '$.l' AS DOUBLE),
            'close', try_cast(item ->> '$.c' AS DOUBLE),
            'volume', if(try_cast(item ->> '$.v' AS DOUBLE) % 1 = 0, try_cast(item ->> '$.v' AS BIGINT), NULL)
        )
        FOR item IN json_extract(envelope, '$.results[*]') IF json_type(item) = 'OBJECT'
    ], []) AS records
FROM (SELECT *, try_cast(body AS JSON) AS envelope FROM api_responses)
