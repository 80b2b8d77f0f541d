-- Where each study's patience would have run out, counting failures in a row and in total.
WITH trials AS (
    SELECT *,
           if(trial_state = 'COMPLETE', if(isnan(objectives[1].score), NULL, objectives[1].score), NULL) AS score,
           if(objectives[1].direction = 'maximize', -score, score) AS loss
    FROM tuning_trials
), traced AS (
    SELECT study_name, trial_number,
           arg_min(trial_number, (loss, trial_number)) OVER (PARTITION BY study_name ORDER BY trial_number) AS leader
    FROM trials
    WHERE score IS NOT NULL
), counted AS (
    SELECT study_name, trial_number,
           count(*) OVER (PARTITION BY study_name, leader ORDER BY trial_number) - 1 AS in_a_row,
           count(*) FILTER (leader != trial_number) OVER (PARTITION BY study_name ORDER BY trial_number) AS in_total
    FROM traced
)
SELECT study_name, patience,
       min(trial_number) FILTER (in_a_row = patience) AS stop_with_reset,
       min(trial_number) FILTER (in_total = patience) AS stop_without_reset
FROM (SELECT *, unnest([25, 100, 200]) AS patience FROM counted)
GROUP BY ALL
