WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
),
strings AS (
    SELECT doc_id, place, data[place:place + 49] AS string
    FROM (SELECT doc_id, data, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
),
judged AS (
    SELECT doc_id, place, hex(string[1:1]) AS byte,
        octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeated
    FROM strings
),
covered AS (
    SELECT doc_id, place, byte,
        bool_or(repeated) OVER (in_order ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed,
        bool_or(repeated) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
