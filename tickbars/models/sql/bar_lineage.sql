-- uses: ranked_rows
SELECT
    symbol,
    trade_date,
    first(_source_file ORDER BY tick_at) FILTER (kept) AS open_file,
    last(_source_file ORDER BY tick_at) FILTER (kept) AS close_file,
    list_sort(list_distinct(list(_source_file) FILTER (kept))) AS source_files,
    max(_ingested_at) FILTER (kept) AS last_loaded_at,
    count(*) FILTER (kept) AS tick_count,
    count(*) FILTER (kept AND _source_file IS NULL) AS untraced_ticks,
    count(*) FILTER (NOT kept) AS discarded_rows
FROM (SELECT *, version_rank = 1 AS kept FROM ranked_rows)
GROUP BY ALL
