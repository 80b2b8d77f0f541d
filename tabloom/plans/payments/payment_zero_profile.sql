-- Zeros, and present values other than zero, in each money column.
SELECT column_name,
       count(*) FILTER (value = 0) AS n_zero,
       count(*) FILTER (value != 0 AND NOT isnan(value)) AS n_nonzero
FROM (SELECT DISTINCT ON (txn_id) * FROM payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest))
GROUP BY column_name
