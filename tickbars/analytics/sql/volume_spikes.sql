-- uses: bars
SELECT symbol, trade_date, total_volume, median(total_volume::DOUBLE) OVER earlier AS usual_volume,
    total_volume / usual_volume AS volume_ratio
FROM bars
WHERE total_volume > 0
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 10 AND total_volume >= 3 * usual_volume
