-- Each review as 512 word ids divided by the vocabulary size.
WITH cleaned AS (
    SELECT review_id, label,
           regexp_replace(lower(coalesce(text, '')), '[^a-z\t-\r\x{85}\p{Z}]', '', 'g') AS clean_text,
           [word FOR word IN string_split(clean_text, ' ') IF word != ''] AS words
    FROM movie_reviews
), occurrences AS (
    SELECT review_id, label, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cleaned
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY min((review_id, place))) + 1 AS word_id
    FROM occurrences
    WHERE label IS NOT NULL
    GROUP BY word
), encoded AS (
    SELECT review_id,
           list(coalesce(word_id, 1) / (SELECT count(*) + 2 FROM vocabulary) ORDER BY place) AS scaled,
           count(*) - count(word_id) AS unknown
    FROM occurrences LEFT JOIN vocabulary USING (word)
    WHERE place <= 512
    GROUP BY review_id
)
SELECT review_id, list_resize(coalesce(scaled, []), 512, 0)::FLOAT[] AS encoding, coalesce(unknown, 0)::INT AS n_unknown
FROM movie_reviews LEFT JOIN encoded USING (review_id)
