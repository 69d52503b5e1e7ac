-- uses: judged_responses=responses_in_both_layouts, lines=extracted_lines, raw=accepted_rows
-- uses: daily_prices, data_test_report
SELECT *,
    (SELECT sum(failures) = 0 FROM data_test_report) AS tests_passed,
    (SELECT count(*) FROM raw) AS raw_rows
FROM daily_prices
