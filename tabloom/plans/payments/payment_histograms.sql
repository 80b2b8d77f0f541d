-- Payments in 50 equal-width bins of each money column.
WITH numbers AS (
    SELECT [x FOR x IN [COLUMNS(* EXCLUDE (txn_id, type, nameorig, namedest, arrived_at))::DOUBLE] IF NOT isnan(x)][1]
    FROM (SELECT DISTINCT ON (txn_id) * FROM payments)
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest))
), ranges AS (
    SELECT column_name,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name
), binned AS (
    SELECT column_name, value, least(floor((value - low) / (high - low) * 50), 49)::INT AS bin
    FROM cells JOIN ranges USING (column_name)
)
SELECT column_name, bin,
       low + bin * (high - low) / 50 AS bin_low,
       low + (bin + 1) * (high - low) / 50 AS bin_high,
       count(value) AS n_rows
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
