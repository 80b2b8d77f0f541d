-- The reviews as they come back from CSV, where an empty text cannot be told from a null one.
SELECT review_id, nullif(text, '') AS text, label
FROM movie_reviews
