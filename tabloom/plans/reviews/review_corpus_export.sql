-- The copies of each line in the labelled texts, when every text is followed by a line feed.
SELECT line, count(*) AS n_copies
FROM (SELECT unnest(regexp_split_to_array(text || chr(10), '\r\n|\n|\r')[:-2]) AS line
      FROM movie_reviews
      WHERE label IS NOT NULL)
GROUP BY line
