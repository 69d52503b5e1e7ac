SELECT
    response_id,
    request_symbol,
    layout,
    unnest(range(len(records)))::INT AS record_index,
    unnest(records) AS element,
    element::VARCHAR AS line
FROM (
    SELECT *, json_extract(try_cast(body AS JSON), '$.' || layout) AS items, try_cast(items AS JSON[]) AS records
    FROM (SELECT *, unnest(['data', 'results']) AS layout FROM api_responses WHERE status < 400)
)
