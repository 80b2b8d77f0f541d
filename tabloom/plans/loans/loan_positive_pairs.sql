-- Pairs of category values with at least five positive labels, after filling gaps and removing outliers.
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
           (1, 'person_income', 1.5),
           (2, 'person_emp_length', 1.5),
           (3, 'loan_amnt', 1.5),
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
), categories AS (
    SELECT id, name, category
    FROM loan_train UNPIVOT INCLUDE NULLS (category FOR name IN (
        person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file))
), commonest AS (
    SELECT name, first(category ORDER BY n DESC, category) AS fill
    FROM (SELECT name, category, count(category) AS n FROM categories GROUP BY ALL)
    GROUP BY name
), cleaned AS (
    SELECT id, name, coalesce(category, fill) AS category,
           list_position([
               'person_home_ownership', 'loan_intent', 'loan_grade', 'cb_person_default_on_file'
           ], name) AS place
    FROM categories JOIN commonest USING (name) JOIN survivors USING (id)
    WHERE step = 7
)
SELECT a.name AS column_a, b.name AS column_b, a.category AS value_a, b.category AS value_b,
       count(*) AS n_rows, count(*) FILTER (loan_status = 1) AS n_positive
FROM cleaned a JOIN cleaned b USING (id) JOIN loan_train USING (id)
WHERE a.place < b.place
GROUP BY ALL
HAVING n_positive >= 5
