-- uses: attempts
SELECT run_date, attempt, good_responses FROM attempts WHERE outcome = 'empty'
