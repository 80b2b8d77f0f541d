-- Quartiles, whiskers and outlier counts of the numeric policy columns.
WITH numbers AS (
    SELECT id, column_name, if(isnan(raw), NULL, raw) AS value
    FROM policies UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        age, annual_income, dependents, health_score, previous_claims, vehicle_age, credit_score,
        insurance_duration, premium_amount))
), boxes AS (
    SELECT column_name,
           count(value) AS n_present,
           quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low,
           q3 + 1.5 * (q3 - q1) AS high
    FROM numbers
    GROUP BY column_name
)
SELECT column_name, n_present, q1, median, q3,
       min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
       max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (value < low) AS n_below,
       count(*) FILTER (value > high) AS n_above
FROM numbers JOIN boxes USING (column_name)
GROUP BY ALL
