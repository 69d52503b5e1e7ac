-- uses: daily_prices, data_test_report
SELECT (SELECT list(daily_prices) FROM daily_prices) AS facts, sum(failures)::BIGINT AS failures FROM data_test_report
