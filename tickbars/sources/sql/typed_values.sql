-- uses: lines
SELECT lines.*,
    try_cast(line AS JSON) AS record,
    if(json_type(record, '$.symbol') = 'VARCHAR', record ->> '$.symbol', NULL) AS symbol,
    record ->> '$.timestamp' AS time_text,
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN make_timestamptz(epoch_us(try_cast(time_text AS TIMESTAMP)))
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(time_text AS TIMESTAMPTZ)
        ELSE make_timestamptz((try_cast(time_text AS DECIMAL(17, 6))::DECIMAL(28, 6) * 1000000)::BIGINT)
    END AS "timestamp",
    try_cast(record ->> '$.open' AS DOUBLE) AS open,
    try_cast(record ->> '$.high' AS DOUBLE) AS high,
    try_cast(record ->> '$.low' AS DOUBLE) AS low,
    try_cast(record ->> '$.close' AS DOUBLE) AS close,
    if(try_cast(record ->> '$.volume' AS DOUBLE) % 1 = 0, try_cast(record ->> '$.volume' AS BIGINT), NULL) AS volume
FROM lines
WHERE regexp_matches(line, '[^\s\x{0b}\x{85}\p{Z}]')
