-- uses: clean_rows
WITH RECURSIVE
    renames AS (SELECT * FROM corporate_actions WHERE kind = 'rename' AND new_symbol <> symbol),
    successors AS (SELECT symbol, last(new_symbol ORDER BY ex_date, action_id) AS successor FROM renames GROUP BY symbol),
    known AS (SELECT symbol FROM clean_rows UNION SELECT symbol FROM renames UNION SELECT new_symbol FROM renames),
    resolved AS (
        SELECT symbol, symbol AS current_symbol, 0 AS hops FROM known ANTI JOIN successors USING (symbol)
        UNION ALL
        SELECT successors.symbol, current_symbol, hops + 1 FROM resolved JOIN successors ON successor = resolved.symbol
    ),
    histories AS (
        SELECT current_symbol, count(DISTINCT trade_date) AS history_days
        FROM resolved
        LEFT JOIN clean_rows USING (symbol)
        GROUP BY current_symbol
    )
SELECT symbol, current_symbol, hops, history_days
FROM known
LEFT JOIN resolved USING (symbol)
LEFT JOIN histories USING (current_symbol)
