-- Each study's best score so far at every scored trial.
WITH trials AS (
    SELECT *,
           if(trial_state = 'COMPLETE', if(isnan(objectives[1].score), NULL, objectives[1].score), NULL) AS score,
           if(objectives[1].direction = 'maximize', -score, score) AS loss
    FROM tuning_trials
)
SELECT study_name, trial_number, score,
       arg_min(score, (loss, trial_number)) OVER so_far AS best_score,
       arg_min(trial_number, (loss, trial_number)) OVER so_far AS best_trial_number,
       best_trial_number = trial_number AS improved
FROM trials
WHERE score IS NOT NULL
WINDOW so_far AS (PARTITION BY study_name ORDER BY trial_number)
