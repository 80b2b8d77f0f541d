-- Each numeric parameter over the best tenth of a study's trials.
WITH trials AS (
    SELECT *,
           if(trial_state = 'COMPLETE', if(isnan(objectives[1].score), NULL, objectives[1].score), NULL) AS score,
           if(objectives[1].direction = 'maximize', -score, score) AS loss
    FROM tuning_trials
), leaders AS (
    SELECT *, row_number() OVER (PARTITION BY study_name ORDER BY loss NULLS LAST, trial_number) AS place
    FROM trials
    QUALIFY loss IS NOT NULL AND place <= greatest(count(*) OVER (PARTITION BY study_name) // 10, 1)
)
SELECT study_name, replace(name, 'params_', '') AS parameter,
       count(*) AS n_values,
       max(value) FILTER (place = 1) AS best_value,
       min(value) AS minimum,
       median(value) AS median,
       max(value) AS maximum
FROM leaders UNPIVOT (value FOR name IN (
    params_learning_rate, params_n_estimators, params_max_depth, params_subsample,
    params_colsample_bytree, params_gamma, params_reg_alpha, params_reg_lambda, params_units,
    params_n_layers))
WHERE NOT isnan(value)
GROUP BY ALL
