-- uses: continuous_histories
WITH
    prices AS (SELECT symbol, trade_date, adj_close FROM continuous_histories SEMI JOIN listings USING (symbol)),
    sessions AS (
        SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS number
        FROM market_calendar
        WHERE session_open IS NOT NULL
            AND cal_date BETWEEN (SELECT min(trade_date) FROM prices) AND (SELECT max(trade_date) FROM prices)
    ),
    marks AS (
        SELECT symbol, number, arg_max(adj_close, trade_date) AS mark,
            coalesce(mark > 1.000000001::DOUBLE * avg(adj_close) FILTER (trade_date > cal_date - 7), false) AS held
        FROM sessions JOIN prices ON trade_date <= cal_date
        GROUP BY symbol, number
    ),
    weights AS (SELECT *, if(held, 1 / count_if(held) OVER (PARTITION BY number), 0) AS weight FROM marks),
    steps AS (
        SELECT
            now.number,
            count_if(now.held)::BIGINT AS holdings,
            coalesce(avg(now.mark / earlier.mark) FILTER (earlier.held) - 1, 0) AS gross_return,
            sum(abs(now.weight - coalesce(earlier.weight, 0))) AS turnover
        FROM weights AS now
        LEFT JOIN weights AS earlier ON earlier.symbol = now.symbol AND earlier.number = now.number - 1
        GROUP BY now.number
    )
SELECT cal_date AS trade_date, holdings, gross_return, turnover,
    product(1 + gross_return - turnover / 1000) OVER (ORDER BY number) AS equity
FROM sessions JOIN steps USING (number)
