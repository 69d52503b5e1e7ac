-- uses: raw=accepted_rows, daily_prices
SELECT *
FROM daily_prices
JOIN (SELECT symbol, trade_date, 2 * count(*) AS raw_rows FROM clean_rows GROUP BY ALL) USING (symbol, trade_date)
