-- uses: close_returns
SELECT symbol, peer_group, trade_date, daily_return FROM close_returns JOIN listings USING (symbol)
