-- Type, role, gaps and distinct values of every policy column.
WITH numbers AS (
    SELECT id, column_name, if(isnan(raw), NULL, raw) AS value
    FROM policies UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        age, annual_income, dependents, health_score, previous_claims, vehicle_age, credit_score,
        insurance_duration, premium_amount))
), cells AS (
    SELECT 'id' AS column_name, 'bigint' AS data_type, id::VARCHAR AS value FROM policies
    UNION ALL
    SELECT column_name, 'double', if(value = 0, 0, value)::VARCHAR FROM numbers
    UNION ALL
    SELECT column_name, 'string', value
    FROM policies UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        gender, marital_status, education, occupation, area, policy_type, smoker, property_type,
        policy_start_date))
)
SELECT column_name, data_type,
       CASE WHEN column_name = 'id' THEN 'key'
            WHEN column_name = 'premium_amount' THEN 'target'
            WHEN data_type = 'string' THEN 'categorical'
            ELSE 'numeric' END AS column_role,
       count(*) AS n_rows,
       count(*) - count(value) AS n_missing,
       count(value) AS n_present,
       count(DISTINCT value) AS n_distinct,
       n_distinct <= 10 AS low_cardinality
FROM cells
GROUP BY column_name, data_type
