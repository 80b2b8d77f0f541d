-- All policies with gaps filled by the means and commonest values of the priced ones.
WITH present AS (
    SELECT id, [x FOR x IN [COLUMNS('age|income|dependents|score|claims|duration|premium')] IF NOT isnan(x)][1],
           gender, marital_status, education, occupation, area, policy_type, smoker, property_type
    FROM policies
), priced AS (
    FROM present WHERE premium_amount IS NOT NULL
)
SELECT id,
       coalesce(age, (SELECT avg(age) FROM priced)) AS age,
       coalesce(annual_income, (SELECT avg(annual_income) FROM priced)) AS annual_income,
       coalesce(dependents, (SELECT avg(dependents) FROM priced)) AS dependents,
       coalesce(health_score, (SELECT avg(health_score) FROM priced)) AS health_score,
       coalesce(previous_claims, (SELECT avg(previous_claims) FROM priced)) AS previous_claims,
       coalesce(vehicle_age, (SELECT avg(vehicle_age) FROM priced)) AS vehicle_age,
       coalesce(credit_score, (SELECT avg(credit_score) FROM priced)) AS credit_score,
       coalesce(insurance_duration, (SELECT avg(insurance_duration) FROM priced)) AS insurance_duration,
       coalesce(gender, (
           SELECT gender FROM priced GROUP BY 1 ORDER BY count(gender) DESC, 1 LIMIT 1
       )) AS gender,
       coalesce(marital_status, (
           SELECT marital_status FROM priced GROUP BY 1 ORDER BY count(marital_status) DESC, 1 LIMIT 1
       )) AS marital_status,
       coalesce(education, (
           SELECT education FROM priced GROUP BY 1 ORDER BY count(education) DESC, 1 LIMIT 1
       )) AS education,
       coalesce(occupation, (
           SELECT occupation FROM priced GROUP BY 1 ORDER BY count(occupation) DESC, 1 LIMIT 1
       )) AS occupation,
       coalesce(area, (
           SELECT area FROM priced GROUP BY 1 ORDER BY count(area) DESC, 1 LIMIT 1
       )) AS area,
       coalesce(policy_type, (
           SELECT policy_type FROM priced GROUP BY 1 ORDER BY count(policy_type) DESC, 1 LIMIT 1
       )) AS policy_type,
       coalesce(smoker, (
           SELECT smoker FROM priced GROUP BY 1 ORDER BY count(smoker) DESC, 1 LIMIT 1
       )) AS smoker,
       coalesce(property_type, (
           SELECT property_type FROM priced GROUP BY 1 ORDER BY count(property_type) DESC, 1 LIMIT 1
       )) AS property_type
FROM present
