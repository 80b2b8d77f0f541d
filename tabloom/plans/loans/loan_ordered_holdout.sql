-- Each loan's position by id, and whether it is in the first or the last fifth.
SELECT id,
       row_number() OVER (ORDER BY id) - 1 AS row_position,
       row_position < count(*) OVER () // 5 AS in_head,
       row_position >= 4 * count(*) OVER () // 5 AS in_tail
FROM loan_train
