-- uses: ranked_rows
SELECT * EXCLUDE (trade_date),
    CASE
        WHEN lead(version_rank) OVER versions IS NULL THEN 'first'
        WHEN lead([open_price, high_price, low_price, close_price, volume]) OVER versions
            IS NOT DISTINCT FROM [open_price, high_price, low_price, close_price, volume] THEN 'repeat'
        ELSE 'revision'
    END AS change_kind,
    lag(_ingested_at) OVER versions AS superseded_at
FROM ranked_rows
WINDOW versions AS (PARTITION BY symbol, tick_at ORDER BY version_rank)
