-- uses: lines=extracted_lines, raw=raw_after_load, daily_prices, data_test_report
SELECT *, (SELECT sum(failures) = 0 FROM data_test_report) AS tests_passed FROM daily_prices
