-- uses: ticks
SELECT
    own.symbol,
    own.tick_at,
    own.close_price,
    if(epoch_us(own.tick_at) - epoch_us(market.tick_at) <= 900000000, market.tick_at, NULL) AS benchmark_at,
    if(benchmark_at IS NULL, NULL, market.close_price) AS benchmark_close
FROM (SELECT * FROM ticks WHERE symbol <> 'IDX0') AS own
ASOF LEFT JOIN (SELECT * FROM ticks WHERE symbol = 'IDX0' AND close_price > 0) AS market ON own.tick_at >= market.tick_at
