WITH loans AS (
    SELECT [person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file] AS cells
    FROM (FROM loan_train UNION ALL BY NAME FROM loan_archive)
), names(place, name) AS (
    VALUES (1, 'person_home_ownership'), (2, 'loan_intent'), (3, 'loan_grade'), (4, 'cb_person_default_on_file')
), counts AS (
    SELECT a.name AS column_a, b.name AS column_b, cells[a.place] AS value_a, cells[b.place] AS value_b,
        count(*) AS n_rows
    FROM loans, names a, names b
    WHERE a.place < b.place AND value_a IS NOT NULL AND value_b IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT column_a, column_b,
        row_number() OVER (PARTITION BY column_a, column_b ORDER BY n_rows DESC, value_a, value_b) - 1 AS row_position,
        value_a, value_b, n_rows
    FROM counts
)
SELECT 'all_but_last' AS slice_name, * FROM ranked
QUALIFY row_position < max(row_position) OVER (PARTITION BY column_a, column_b)
UNION ALL
SELECT 'nth', * FROM ranked WHERE row_position = 10
