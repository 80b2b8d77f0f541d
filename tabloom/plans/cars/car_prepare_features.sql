-- The cleaned listings as one row per listing and feature.
WITH cleaned AS (
    SELECT * REPLACE (
               if(lower(fuel_type) NOT IN ('–', 'not supported'), lower(fuel_type), 'other') AS fuel_type,
               lower(accident) AS accident,
               if(transmission = '–', 'other', transmission) AS transmission),
           coalesce(NOT isnan(price), false) AS priced
    FROM car_listings
), cells AS (
    SELECT id, priced, name, coalesce(raw, 'none reported') AS category
    FROM cleaned UNPIVOT INCLUDE NULLS (raw FOR name IN (
        brand, model, fuel_type, engine, transmission, ext_col, int_col, accident, clean_title))
), counted AS (
    SELECT *,
           count(*) FILTER (priced) OVER (PARTITION BY name, category) AS n_alike,
           count(*) FILTER (priced) OVER (PARTITION BY name) AS n_priced,
           count(DISTINCT category) FILTER (priced) OVER (PARTITION BY name) AS n_values
    FROM cells
)
SELECT id, priced, name || '=' || category AS feature, 1::DOUBLE AS value
FROM counted WHERE n_values <= 10 AND n_alike > 0
UNION ALL SELECT id, priced, name, n_alike / n_priced FROM counted WHERE n_values > 10
UNION ALL SELECT id, priced, name || '_value_counts', ln(1 + n_alike) FROM counted WHERE name IN ('brand', 'model')
UNION ALL SELECT id, priced, 'model_year', model_year FROM cleaned
UNION ALL SELECT id, priced, 'mileage', mileage FROM cleaned
