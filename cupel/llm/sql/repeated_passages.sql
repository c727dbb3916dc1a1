WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM placed
),
judged AS (
    SELECT doc_id, place, word,
           place + 13 <= n_words
           AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS opens_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(opens_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
