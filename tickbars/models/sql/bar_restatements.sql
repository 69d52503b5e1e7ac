-- uses: bars, first_reported_bars
SELECT
    b.symbol,
    b.trade_date,
    if(f.symbol IS NULL, 'late', 'revised') AS kind,
    f.close_price AS first_close,
    b.close_price AS final_close,
    f.total_volume AS first_volume,
    b.total_volume AS final_volume
FROM bars b
LEFT JOIN first_reported_bars f ON f.symbol = b.symbol AND f.trade_date = b.trade_date
WHERE f.symbol IS NULL
    OR [f.open_price, f.high_price, f.low_price, f.close_price, f.total_volume]
    IS DISTINCT FROM [b.open_price, b.high_price, b.low_price, b.close_price, b.total_volume]
