-- The later features that each encoded feature correlates with by more than 0.8.
WITH numbers AS (
    SELECT id, [x FOR x IN [COLUMNS(* EXCLUDE (
        id, loan_status, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file
    ))::DOUBLE] IF NOT isnan(x)][1]
    FROM loan_train
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
), filled AS (
    SELECT id, feature, coalesce(value, avg(value) OVER (PARTITION BY feature)) AS value FROM cells
), categories AS (
    SELECT id, name, category
    FROM loan_train UNPIVOT INCLUDE NULLS (category FOR name IN (
        person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file))
), indicators AS (
    SELECT id, name, name || '=' || known AS feature, (category IS NOT DISTINCT FROM known)::DOUBLE AS value
    FROM categories JOIN (SELECT DISTINCT name, category AS known FROM categories WHERE known IS NOT NULL) USING (name)
), features AS (
    SELECT id, feature, value, (list_position([
        'person_age', 'person_income', 'person_emp_length', 'loan_amnt', 'loan_int_rate',
        'loan_percent_income', 'cb_person_cred_hist_length', 'person_home_ownership', 'loan_intent',
        'loan_grade', 'cb_person_default_on_file'], coalesce(name, feature)), feature) AS place
    FROM (FROM filled UNION ALL BY NAME FROM indicators)
), pairs AS (
    SELECT a.feature, b.feature AS other, b.place,
           a.place < b.place AND abs(nullif(corr(a.value, b.value), 'NaN')) > 0.8 AS collinear
    FROM features a JOIN features b USING (id)
    GROUP BY a.feature, a.place, b.feature, b.place
)
SELECT feature,
       coalesce(list(other ORDER BY place) FILTER (collinear), []) AS collinear_with,
       len(collinear_with) > 0 AS dropped
FROM pairs
GROUP BY feature
