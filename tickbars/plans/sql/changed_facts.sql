-- apart: tested_facts_of_positive_closes, tested_facts
SELECT
    symbol,
    trade_date,
    coalesce(one_sided, if(differing = '', 'unchanged', 'changed')) AS change_kind,
    if(change_kind = 'changed', differing, NULL) AS changed_columns,
    production_close,
    candidate_close,
    (SELECT failures FROM tested_facts) AS production_failures,
    (SELECT failures FROM tested_facts_of_positive_closes) AS candidate_failures
FROM (
    SELECT
        symbol,
        trade_date,
        CASE WHEN old.symbol IS NULL THEN 'added' WHEN new.symbol IS NULL THEN 'removed' END AS one_sided,
        concat_ws(',',
            if(old.open_price IS DISTINCT FROM new.open_price, 'open_price', NULL),
            if(old.high_price IS DISTINCT FROM new.high_price, 'high_price', NULL),
            if(old.low_price IS DISTINCT FROM new.low_price, 'low_price', NULL),
            if(old.close_price IS DISTINCT FROM new.close_price, 'close_price', NULL),
            if(old.total_volume IS DISTINCT FROM new.total_volume, 'total_volume', NULL),
            if(old.tick_count IS DISTINCT FROM new.tick_count, 'tick_count', NULL),
            if(old.intraday_return_pct IS DISTINCT FROM new.intraday_return_pct, 'intraday_return_pct', NULL),
            if(old.close_price_7d_avg IS DISTINCT FROM new.close_price_7d_avg, 'close_price_7d_avg', NULL)
        ) AS differing,
        old.close_price AS production_close,
        new.close_price AS candidate_close
    FROM (SELECT unnest(facts, recursive := true) FROM tested_facts) AS old
    FULL JOIN (SELECT unnest(facts, recursive := true) FROM tested_facts_of_positive_closes) AS new
        USING (symbol, trade_date)
)
