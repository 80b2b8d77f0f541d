-- Gaps and present values in every column of each loan table.
WITH cells AS (
    SELECT 'loan_train' AS source, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_train) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_archive' AS source, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_archive) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_test' AS source, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_test) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT source, column_name,
       count(*) FILTER (value IS NULL OR value IN ('nan', '-nan')) AS n_missing,
       count(*) - n_missing AS n_present,
       n_missing > 0 AS has_gaps
FROM cells
GROUP BY source, column_name
