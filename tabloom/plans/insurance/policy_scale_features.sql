-- The numeric features, standardised and min-max scaled by the priced policies.
WITH cells AS (
    SELECT id, feature, if(isnan(raw), NULL, raw) AS value, if(NOT isnan(premium_amount), value, NULL) AS trained
    FROM policies UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        age, annual_income, dependents, health_score, previous_claims, vehicle_age, credit_score,
        insurance_duration))
), scaled AS (
    SELECT id, feature,
           (value - avg(trained) OVER same) / coalesce(nullif(stddev_pop(trained) OVER same, 0), 1) AS standard,
           (value - min(trained) OVER same)
               / coalesce(nullif(max(trained) OVER same - min(trained) OVER same, 0), 1) AS minmax
    FROM cells
    WINDOW same AS (PARTITION BY feature)
)
SELECT id,
       max(standard) FILTER (feature = 'age') AS age_standard,
       max(standard) FILTER (feature = 'annual_income') AS annual_income_standard,
       max(standard) FILTER (feature = 'dependents') AS dependents_standard,
       max(standard) FILTER (feature = 'health_score') AS health_score_standard,
       max(standard) FILTER (feature = 'previous_claims') AS previous_claims_standard,
       max(standard) FILTER (feature = 'vehicle_age') AS vehicle_age_standard,
       max(standard) FILTER (feature = 'credit_score') AS credit_score_standard,
       max(standard) FILTER (feature = 'insurance_duration') AS insurance_duration_standard,
       max(minmax) FILTER (feature = 'age') AS age_minmax,
       max(minmax) FILTER (feature = 'annual_income') AS annual_income_minmax,
       max(minmax) FILTER (feature = 'dependents') AS dependents_minmax,
       max(minmax) FILTER (feature = 'health_score') AS health_score_minmax,
       max(minmax) FILTER (feature = 'previous_claims') AS previous_claims_minmax,
       max(minmax) FILTER (feature = 'vehicle_age') AS vehicle_age_minmax,
       max(minmax) FILTER (feature = 'credit_score') AS credit_score_minmax,
       max(minmax) FILTER (feature = 'insurance_duration') AS insurance_duration_minmax
FROM scaled
GROUP BY id
