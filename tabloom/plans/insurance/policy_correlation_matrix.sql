-- Pearson correlations of all numbers and category indicators, each pair on its own complete rows.
WITH numbers AS (
    SELECT id, column_name, if(isnan(raw), NULL, raw) AS value
    FROM policies UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        age, annual_income, dependents, health_score, previous_claims, vehicle_age, credit_score,
        insurance_duration, premium_amount))
), categories AS (
    SELECT id, name, category
    FROM policies UNPIVOT INCLUDE NULLS (category FOR name IN (
        gender, marital_status, education, occupation, area, policy_type, smoker, property_type))
), indicators AS (
    SELECT id, name, name || '=' || known AS feature, (category IS NOT DISTINCT FROM known)::DOUBLE AS value
    FROM categories JOIN (SELECT DISTINCT name, category AS known FROM categories WHERE known IS NOT NULL) USING (name)
), cells AS (
    FROM numbers UNION ALL SELECT id, feature, value FROM indicators
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(a.value + b.value) AS n_rows, nullif(corr(a.value, b.value), 'NaN') AS r
FROM cells a JOIN cells b USING (id)
GROUP BY ALL
