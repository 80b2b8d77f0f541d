-- Every value of every string column, with its count, share and rank.
WITH counts AS (
    SELECT column_name, value, count(*) AS n_rows
    FROM car_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        brand, model, fuel_type, engine, transmission, ext_col, int_col, accident, clean_title))
    GROUP BY ALL
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value NULLS LAST) AS value_rank,
       value,
       n_rows,
       if(value IS NULL, NULL, n_rows) / sum(if(value IS NULL, 0, n_rows)) OVER (PARTITION BY column_name) AS share
FROM counts
