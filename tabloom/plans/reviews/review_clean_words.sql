-- Each review's cleaned text and words, and the length of the longest review.
WITH cleaned AS (
    SELECT review_id, label,
           regexp_replace(lower(coalesce(text, '')), '[^a-z\t-\r\x{85}\p{Z}]', '', 'g') AS clean_text,
           [word FOR word IN string_split(clean_text, ' ') IF word != ''] AS words
    FROM movie_reviews
)
SELECT review_id, clean_text, words, len(words)::INT AS n_words, max(len(words)) OVER ()::INT AS max_words
FROM cleaned
