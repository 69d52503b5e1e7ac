-- uses: bars
-- Decimal division would go through doubles, so the return is rounded in whole billionths.
SELECT * EXCLUDE (change, base),
    ((sign(change) * sign(base) * ((2 * abs(change) * 1000000000 + abs(base)) // (2 * abs(base))))::DECIMAL(28, 0)
        * 0.000000001)::DECIMAL(38, 9) AS intraday_return_pct
FROM (
    SELECT *,
        ((close_price - open_price) * 1000000000)::HUGEINT AS change,
        nullif((open_price * 1000000000)::HUGEINT, 0) AS base
    FROM bars
)
