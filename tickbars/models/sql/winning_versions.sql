-- uses: ranked_rows
SELECT
    symbol, tick_at, _ingested_at, _source_file, close_price, open_price, high_price, low_price, volume,
    count(*) OVER (PARTITION BY symbol, tick_at) AS versions
FROM ranked_rows
QUALIFY version_rank = 1
