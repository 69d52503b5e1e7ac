SELECT
    source_file,
    coalesce(any_value(landed), 0) AS landed_lines,
    coalesce(sum(loaded), 0)::BIGINT AS raw_rows,
    count(loaded) AS loads,
    CASE
        WHEN count(landed) = 0 THEN 'not_landed'
        WHEN count(loaded) = 0 THEN 'not_loaded'
        WHEN bool_or(loaded <> landed) THEN 'mismatch'
        WHEN count(loaded) > 1 THEN 'reloaded'
        ELSE 'ok'
    END AS status
FROM (
    SELECT
        'dt=' || dt || '/ticks_' || dt || '.jsonl' AS source_file,
        count(*) FILTER (regexp_matches(line, '[^\s\x{0b}\x{85}\p{Z}]')) AS landed
    FROM landing_lines
    GROUP BY dt
)
FULL JOIN (
    SELECT _source_file AS source_file, count(*) AS loaded
    FROM raw_ticks
    WHERE _source_file IS NOT NULL
    GROUP BY _source_file, _ingested_at
) USING (source_file)
GROUP BY source_file
