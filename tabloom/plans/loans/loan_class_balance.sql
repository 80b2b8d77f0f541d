-- Each labelled source's share of positive loans before and after removing outliers.
WITH RECURSIVE loans AS (
    SELECT {source: 'loan_train', number: id} AS id, * EXCLUDE (id) FROM loan_train
    UNION ALL BY NAME
    SELECT {source: 'loan_archive', number: row_no} AS id, * EXCLUDE (row_no) FROM loan_archive
), numbers AS (
    SELECT id, [x FOR x IN [COLUMNS(* EXCLUDE (
        id, loan_status, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file
    ))::DOUBLE] IF NOT isnan(x)][1]
    FROM loans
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
    SELECT 0, id FROM loans
    UNION ALL
    SELECT step + 1, id
    FROM (SELECT *, quantile_cont(value, 0.25) OVER () AS q1, quantile_cont(value, 0.75) OVER () AS q3
          FROM survivors JOIN steps USING (step) JOIN filled USING (id, feature))
    WHERE value BETWEEN q1 - reach * (q3 - q1) AND q3 + reach * (q3 - q1)
)
SELECT id.source AS source,
       count(*) FILTER (step = 0) AS n_rows,
       avg(loan_status) FILTER (step = 0) AS positive_share,
       count(*) FILTER (step = 7) AS n_kept,
       avg(loan_status) FILTER (step = 7) AS kept_positive_share
FROM loans JOIN survivors USING (id)
GROUP BY ALL
