-- The first and the last five policies by id.
WITH present AS (
    SELECT * REPLACE (
        if(isnan(age), NULL, age) AS age,
        if(isnan(annual_income), NULL, annual_income) AS annual_income,
        if(isnan(dependents), NULL, dependents) AS dependents,
        if(isnan(health_score), NULL, health_score) AS health_score,
        if(isnan(previous_claims), NULL, previous_claims) AS previous_claims,
        if(isnan(vehicle_age), NULL, vehicle_age) AS vehicle_age,
        if(isnan(credit_score), NULL, credit_score) AS credit_score,
        if(isnan(insurance_duration), NULL, insurance_duration) AS insurance_duration,
        if(isnan(premium_amount), NULL, premium_amount) AS premium_amount)
    FROM policies
)
(SELECT 'head' AS part, * FROM present ORDER BY id LIMIT 5)
UNION ALL
(SELECT 'tail' AS part, * FROM present ORDER BY id DESC LIMIT 5)
