-- uses: bars=bars_by_period, daily_ohlc
SELECT * RENAME (intraday_return_pct AS period_return) FROM daily_ohlc
