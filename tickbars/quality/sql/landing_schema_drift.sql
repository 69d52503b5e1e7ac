SELECT
    dt,
    field,
    json_type,
    count(*) AS line_count,
    count(*) / any_value(object_lines) AS share,
    field IN ('symbol', 'timestamp', 'open', 'high', 'low', 'close', 'volume', '_ingested_at', '_source_file') AS known,
    min(dt) OVER (PARTITION BY field, json_type) AS first_seen
FROM (
    SELECT dt, object_lines, entry.key AS field,
        CASE
            WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type)
        END AS json_type
    FROM (
        SELECT dt, line::JSON AS record, count(*) OVER (PARTITION BY dt) AS object_lines
        FROM landing_lines
        WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
    ), json_each(record) AS entry
)
GROUP BY dt, field, json_type
