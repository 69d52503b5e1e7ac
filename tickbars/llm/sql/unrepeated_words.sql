WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 13 AS is_window
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, is_window AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
