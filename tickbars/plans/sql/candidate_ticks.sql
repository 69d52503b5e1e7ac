-- uses: lines=extracted_lines, raw=accepted_rows, ranked_rows
-- The staged ticks as they stood after each accepted run date.
SELECT run_date, ranked_rows.*
FROM (SELECT DISTINCT _source_file AS newest_file, _source_file[4:13]::DATE AS run_date FROM raw)
JOIN ranked_rows ON _source_file <= newest_file
QUALIFY version_rank = min(version_rank) OVER (PARTITION BY run_date, symbol, tick_at)
