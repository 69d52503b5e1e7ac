-- uses: lines=layout_records, typed_values
SELECT response_id, layout, record_index, symbol, "timestamp", open, high, low, close, volume
FROM typed_values
WHERE layout = 'data' AND json_type(record) = 'OBJECT'
UNION ALL
SELECT
    response_id,
    layout,
    record_index,
    regexp_replace(request_symbol, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g'),
    make_timestamptz(try_cast(record ->> '$.t' AS BIGINT) * 1000),
    try_cast(record ->> '$.o' AS DOUBLE),
    try_cast(record ->> '$.h' AS DOUBLE),
    try_cast(record ->> '$.l' AS DOUBLE),
    try_cast(record ->> '$.c' AS DOUBLE),
    if(try_cast(record ->> '$.v' AS DOUBLE) % 1 = 0, try_cast(record ->> '$.v' AS BIGINT), NULL)
FROM typed_values
WHERE layout = 'results' AND json_type(record) = 'OBJECT'
