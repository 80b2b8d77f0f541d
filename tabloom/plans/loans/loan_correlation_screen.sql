-- Each feature's correlation with the label, its rank and the two selections.
WITH numbers AS (
    SELECT id, [x FOR x IN [COLUMNS(* EXCLUDE (
        id, loan_status, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file
    ))::DOUBLE] IF NOT isnan(x)][1]
    FROM loan_train
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
), categories AS (
    SELECT id, name, category
    FROM loan_train UNPIVOT INCLUDE NULLS (category FOR name IN (
        person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file))
), indicators AS (
    SELECT id, name, name || '=' || known AS feature, (category IS NOT DISTINCT FROM known)::DOUBLE AS value
    FROM categories JOIN (SELECT DISTINCT name, category AS known FROM categories WHERE known IS NOT NULL) USING (name)
), correlations AS (
    SELECT feature, nullif(corr(value, loan_status), 'NaN') AS r
    FROM (FROM cells UNION ALL BY NAME FROM indicators) JOIN loan_train USING (id)
    GROUP BY feature
)
SELECT feature, r,
       row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature)::INT AS feature_rank,
       coalesce(abs(r) >= 0.1, false) AS passes,
       r IS NOT NULL AND feature_rank <= 10 AS in_top_ten
FROM correlations
