-- uses: daily_closes
SELECT days.symbol, cal_date AS trade_date, close_price, known.trade_date AS price_date, known.trade_date < cal_date AS is_filled
FROM (
    SELECT symbol, cal_date
    FROM (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM daily_closes GROUP BY symbol)
    JOIN market_calendar ON cal_date BETWEEN first_day AND last_day
    WHERE session_open IS NOT NULL
) AS days
ASOF JOIN daily_closes AS known ON known.symbol = days.symbol AND cal_date >= known.trade_date
