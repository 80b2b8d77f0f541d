-- Category values that only the priced, or only the unpriced, listings have.
WITH cells AS (
    SELECT column_name, value, if(NOT isnan(price), 'train', 'score') AS side
    FROM car_listings UNPIVOT (value FOR column_name IN (
        brand, model, fuel_type, engine, transmission, ext_col, int_col, accident, clean_title))
)
SELECT column_name, value, min(side) AS only_in, count(*) AS n_rows
FROM cells
GROUP BY ALL
HAVING count(DISTINCT side) = 1
