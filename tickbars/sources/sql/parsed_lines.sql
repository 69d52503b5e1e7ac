-- uses: typed_values
SELECT * EXCLUDE (unknown, misfit),
    CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN unknown IS NOT NULL THEN 'unknown_field'
        WHEN misfit IS NOT NULL THEN 'bad_value'
    END AS reason,
    coalesce(unknown, misfit) AS field,
    to_timestamp(epoch(dt) + 30 * 3600) AS _ingested_at,
    'dt=' || dt || '/ticks_' || dt || '.jsonl' AS _source_file
FROM (
    SELECT *,
        list_min([
            key FOR key IN json_keys(record)
            IF key NOT IN ('symbol', 'timestamp', 'open', 'high', 'low', 'close', 'volume', '_ingested_at', '_source_file')
        ]) AS unknown,
        least(
            if(symbol IS NULL AND (record ->> '$.symbol') IS NOT NULL, 'symbol', NULL),
            if("timestamp" IS NULL AND time_text IS NOT NULL, 'timestamp', NULL),
            if(open IS NULL AND (record ->> '$.open') IS NOT NULL, 'open', NULL),
            if(high IS NULL AND (record ->> '$.high') IS NOT NULL, 'high', NULL),
            if(low IS NULL AND (record ->> '$.low') IS NOT NULL, 'low', NULL),
            if(close IS NULL AND (record ->> '$.close') IS NOT NULL, 'close', NULL),
            if(volume IS NULL AND (record ->> '$.volume') IS NOT NULL, 'volume', NULL)
        ) AS misfit
    FROM typed_values
)
