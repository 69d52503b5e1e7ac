-- uses: staged_ticks
SELECT now.*,
    CASE
        WHEN start.symbol IS NULL THEN 'inserted'
        WHEN [start.open_price, start.high_price, start.low_price, start.close_price, start.volume]
            IS DISTINCT FROM [now.open_price, now.high_price, now.low_price, now.close_price, now.volume] THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM staged_ticks AS now
LEFT JOIN (
    SELECT * FROM ranked_rows
    WHERE _ingested_at IS NULL OR _ingested_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY symbol, tick_at)
) AS start ON start.symbol = now.symbol AND start.tick_at = now.tick_at
