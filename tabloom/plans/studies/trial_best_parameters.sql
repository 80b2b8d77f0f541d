-- The parameters of each study's best scored trial.
WITH trials AS (
    SELECT *,
           if(trial_state = 'COMPLETE', if(isnan(objectives[1].score), NULL, objectives[1].score), NULL) AS score,
           if(objectives[1].direction = 'maximize', -score, score) AS loss
    FROM tuning_trials
), best AS (
    SELECT DISTINCT ON (study_name) * FROM trials WHERE score IS NOT NULL ORDER BY loss, trial_number
)
SELECT study_name, trial_number, score, replace(name, 'params_', '') AS parameter, value AS number, NULL AS text
FROM best UNPIVOT (value FOR name IN (
    params_learning_rate, params_n_estimators, params_max_depth, params_subsample,
    params_colsample_bytree, params_gamma, params_reg_alpha, params_reg_lambda, params_units,
    params_n_layers))
WHERE NOT isnan(value)
UNION ALL
SELECT study_name, trial_number, score, 'optimizer', NULL, params_optimizer FROM best WHERE params_optimizer IS NOT NULL
