-- Statistics of each numeric feature before and after removing outliers.
WITH RECURSIVE numbers AS (
    SELECT id, [x FOR x IN [COLUMNS(* EXCLUDE (
        id, loan_status, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file
    ))::DOUBLE] IF NOT isnan(x)][1]
    FROM loan_train
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
), filled AS (
    SELECT id, feature, coalesce(value, avg(value) OVER (PARTITION BY feature)) AS value FROM cells
), steps(step, feature, reach) AS (
    VALUES (0, 'person_age', 1.5),
           (1, 'person_income', 6.0),
           (2, 'person_emp_length', 1.5),
           (3, 'loan_amnt', 3.0),
           (4, 'loan_int_rate', 1.5),
           (5, 'loan_percent_income', 1.5),
           (6, 'cb_person_cred_hist_length', 1.5)
), survivors(step, id) AS (
    SELECT 0, id FROM loan_train
    UNION ALL
    SELECT step + 1, id
    FROM (SELECT *, quantile_cont(value, 0.25) OVER () AS q1, quantile_cont(value, 0.75) OVER () AS q3
          FROM survivors JOIN steps USING (step) JOIN filled USING (id, feature))
    WHERE value BETWEEN q1 - reach * (q3 - q1) AND q3 + reach * (q3 - q1)
), statistics AS (
    SELECT step, feature,
           unnest(['count', 'mean', 'std', 'min', 'max']) AS statistic,
           unnest([count(value), avg(value), stddev_samp(value), min(value), max(value)]) AS figure
    FROM filled JOIN survivors USING (id)
    GROUP BY step, feature
)
SELECT feature, statistic, a.figure AS original, b.figure AS cleaned, a.figure - b.figure AS difference,
       row_number() OVER (
           PARTITION BY statistic ORDER BY round(abs(a.figure - b.figure), 9) DESC NULLS LAST, feature
       )::INT AS change_rank
FROM statistics a JOIN statistics b USING (feature, statistic)
WHERE a.step = 0 AND b.step = 7
