-- Counts, moments and exact quartiles of the numeric payment columns.
WITH numbers AS (
    SELECT [x FOR x IN [COLUMNS(* EXCLUDE (txn_id, type, nameorig, namedest, arrived_at))::DOUBLE] IF NOT isnan(x)][1]
    FROM (SELECT DISTINCT ON (txn_id) * FROM payments)
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        step, amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest, isfraud, isflaggedfraud))
)
SELECT column_name,
       count(value) AS n_present,
       count(*) - count(value) AS n_missing,
       count(*) FILTER (value = 0) AS n_zero,
       avg(value) AS mean,
       stddev_samp(value) AS std,
       min(value) AS minimum,
       quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3,
       max(value) AS maximum,
       q3 - q1 AS iqr
FROM cells
GROUP BY column_name
