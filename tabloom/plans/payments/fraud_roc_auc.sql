-- The area under the ROC curve of each candidate score, from the mean rank of the fraudulent payments.
WITH numbers AS (
    SELECT [x FOR x IN [COLUMNS(* EXCLUDE (txn_id, type, nameorig, namedest, arrived_at))::DOUBLE] IF NOT isnan(x)][1]
    FROM (SELECT DISTINCT ON (txn_id) * FROM payments)
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest, isflaggedfraud))
), ranked AS (
    SELECT column_name, if(value IS NULL, NULL, isfraud) AS label,
           rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS place
    FROM cells
)
SELECT column_name AS score_column,
       count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (avg(place) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY column_name
