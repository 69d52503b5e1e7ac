WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), judged AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM judged
