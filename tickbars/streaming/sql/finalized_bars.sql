-- uses: raw=rows_on_time, bars
SELECT bars.*, coalesce(late_rows, 0) AS late_rows
FROM bars
LEFT JOIN (
    SELECT
        upper(regexp_replace(symbol, '^[\s\x{0b}\x{85}\p{Z}]+|[\s\x{0b}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
        make_timestamp(epoch_us("timestamp"))::DATE AS trade_date,
        count(*) AS late_rows
    FROM rows_with_lateness
    WHERE is_late
    GROUP BY 1, 2
) USING (symbol, trade_date)
