-- uses: ticks
SELECT
    sector,
    venue,
    month_start,
    count(DISTINCT symbol) AS symbols,
    count(*) AS tick_count,
    coalesce(sum(volume) FILTER (close_price > 0 AND volume > 0), 0)::BIGINT AS total_volume,
    coalesce(sum(close_price::DOUBLE * volume) FILTER (close_price > 0 AND volume > 0), 0) AS turnover
FROM (
    SELECT ticks.*,
        coalesce(sector, 'unknown') AS sector,
        coalesce(venue, 'unknown') AS venue,
        date_trunc('month', trade_date)::DATE AS month_start
    FROM ticks
    LEFT JOIN listings USING (symbol)
)
GROUP BY CUBE (sector, venue, month_start)
HAVING count(*) > 0
