-- The share of each study's score variance that lies between the groups of a parameter.
WITH trials AS (
    SELECT *,
           if(trial_state = 'COMPLETE', if(isnan(objectives[1].score), NULL, objectives[1].score), NULL) AS score,
           if(objectives[1].direction = 'maximize', -score, score) AS loss
    FROM tuning_trials
), grouped AS (
    SELECT study_name, replace(name, 'params_', '') AS parameter, score,
           (5 * (rank() OVER (PARTITION BY study_name, name ORDER BY value) - 1)
               // count(*) OVER (PARTITION BY study_name, name))::VARCHAR AS level
    FROM trials UNPIVOT (value FOR name IN (
        params_learning_rate, params_n_estimators, params_max_depth, params_subsample,
        params_colsample_bytree, params_gamma, params_reg_alpha, params_reg_lambda, params_units,
        params_n_layers))
    WHERE score IS NOT NULL AND NOT isnan(value)
    UNION ALL
    SELECT study_name, 'optimizer', score, params_optimizer
    FROM trials
    WHERE score IS NOT NULL AND params_optimizer IS NOT NULL
)
SELECT study_name, parameter, count(*) AS n_trials,
       if(min(score) < max(score), var_pop(level_mean) / var_pop(score), NULL) AS importance
FROM (SELECT *, avg(score) OVER (PARTITION BY study_name, parameter, level) AS level_mean FROM grouped)
GROUP BY study_name, parameter
HAVING n_trials >= 2
