-- The feature at which each loan falls outside the usual fences, and outside the tight ones.
WITH RECURSIVE numbers AS (
    SELECT id, [x FOR x IN [COLUMNS(* EXCLUDE (
        id, loan_status, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file
    ))::DOUBLE] IF NOT isnan(x)][1]
    FROM loan_train
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
), steps(step, feature, reach) AS (
    VALUES (0, 'person_age', 1.5),
           (1, 'person_income', 1.5),
           (2, 'person_emp_length', 1.5),
           (3, 'loan_amnt', 1.5),
           (4, 'loan_int_rate', 1.5),
           (5, 'loan_percent_income', 1.5),
           (6, 'cb_person_cred_hist_length', 1.5)
), survivors(tight, step, id) AS (
    SELECT unnest([false, true]), 0, id FROM loan_train
    UNION ALL
    SELECT tight, step + 1, id
    FROM (SELECT *,
                 quantile_cont(value, 0.25) OVER (PARTITION BY tight) AS q1,
                 quantile_cont(value, 0.75) OVER (PARTITION BY tight) AS q3
          FROM survivors JOIN steps USING (step) JOIN cells USING (id, feature))
    WHERE value BETWEEN q1 - reach * (q3 - q1) AND if(tight, q1, q3) + reach * (q3 - q1)
)
SELECT id, max(feature) FILTER (NOT tight) AS dropped_by, max(feature) FILTER (tight) AS dropped_by_tight
FROM (SELECT tight, id, max(step) AS step FROM survivors GROUP BY ALL) LEFT JOIN steps USING (step)
GROUP BY id
