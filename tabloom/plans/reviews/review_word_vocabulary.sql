-- The words of the labelled reviews, numbered from 2 in order of first appearance.
WITH cleaned AS (
    SELECT review_id, label,
           regexp_replace(lower(coalesce(text, '')), '[^a-z\t-\r\x{85}\p{Z}]', '', 'g') AS clean_text,
           [word FOR word IN string_split(clean_text, ' ') IF word != ''] AS words
    FROM movie_reviews
), occurrences AS (
    SELECT review_id, label, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cleaned
)
SELECT word, row_number() OVER (ORDER BY min((review_id, place))) + 1 AS word_id, count(*) AS n_occurrences
FROM occurrences
WHERE label IS NOT NULL
GROUP BY word
