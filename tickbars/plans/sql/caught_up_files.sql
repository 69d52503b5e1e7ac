-- uses: parsed_lines
SELECT
    dt,
    CASE WHEN stored > 0 THEN 'skipped' WHEN invalid > 0 THEN 'rejected' ELSE 'loaded' END AS action,
    if(action = 'loaded', landed, 0) AS rows_appended,
    stored + rows_appended AS raw_rows
FROM (
    SELECT
        dt,
        (SELECT count(*) FROM raw_ticks WHERE _source_file = 'dt=' || files.dt || '/ticks_' || files.dt || '.jsonl') AS stored,
        (SELECT count(*) FROM parsed_lines WHERE parsed_lines.dt = files.dt) AS landed,
        (SELECT count(reason) FROM parsed_lines WHERE parsed_lines.dt = files.dt) AS invalid
    FROM (SELECT DISTINCT dt FROM landing_lines) AS files
)
