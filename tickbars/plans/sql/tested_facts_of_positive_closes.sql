-- uses: raw=raw_with_positive_closes, tested_facts
SELECT * FROM tested_facts
