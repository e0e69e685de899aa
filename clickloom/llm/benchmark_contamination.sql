WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
places AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM (
        SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    )
),
phrases AS MATERIALIZED (
    SELECT item_id, ahead AS phrase FROM places WHERE item_id IS NOT NULL AND len(ahead) = least(n_words, 13)
),
candidates AS MATERIALIZED (
    SELECT doc_id, place, ahead[:length] AS phrase
    FROM places, (SELECT DISTINCT len(phrase) AS length FROM phrases)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list(DISTINCT item_id ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
        FROM candidates JOIN phrases USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
