-- uses: ticks
SELECT trade_date, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS failures, failures * 100 <= checked AS passed
FROM (
    SELECT trade_date, 'high_low' AS rule, high_price >= low_price AS holds FROM ticks
    UNION ALL SELECT trade_date, 'open_in_range',
        if(low_price + high_price IS NULL, NULL, open_price BETWEEN low_price AND high_price) FROM ticks
    UNION ALL SELECT trade_date, 'close_in_range',
        if(low_price + high_price IS NULL, NULL, close_price BETWEEN low_price AND high_price) FROM ticks
    UNION ALL SELECT trade_date, 'volume_not_negative', volume >= 0 FROM ticks
    UNION ALL SELECT trade_date, 'not_future', tick_at <= _ingested_at FROM ticks
)
GROUP BY trade_date, rule
