-- One feature array per loan: the grade's code, the other categories' indicators, then the numbers.
WITH loans AS (
    SELECT *,
           (SELECT list_sort(list_distinct(list(loan_grade))) FROM loan_train) AS grades,
           (SELECT list_sort(list_distinct(list(person_home_ownership))) FROM loan_train) AS ownerships,
           (SELECT list_sort(list_distinct(list(loan_intent))) FROM loan_train) AS intents,
           (SELECT list_sort(list_distinct(list(cb_person_default_on_file))) FROM loan_train) AS defaults
    FROM (SELECT 'loan_train' AS source, * FROM loan_train
          UNION ALL BY NAME SELECT 'loan_test' AS source, * FROM loan_test)
)
SELECT source, id,
       [list_position(grades, loan_grade) - 1]::DOUBLE[]
       || [(known IS NOT DISTINCT FROM person_home_ownership)::DOUBLE FOR known IN ownerships]
       || [(known IS NOT DISTINCT FROM loan_intent)::DOUBLE FOR known IN intents]
       || [(known IS NOT DISTINCT FROM cb_person_default_on_file)::DOUBLE FOR known IN defaults]
       || [if(isnan(number), NULL, number) FOR number IN [
           person_age, person_income, person_emp_length, loan_amnt, loan_int_rate,
           loan_percent_income, cb_person_cred_hist_length]] AS features
FROM loans
