-- The complete trials that no other trial of their study dominates.
WITH eligible AS (
    SELECT study_name, trial_number,
           [o.score FOR o IN objectives] AS scores,
           list_resize([if(o.direction = 'maximize', -o.score, o.score) FOR o IN objectives], 3, 0) AS losses
    FROM tuning_trials
    WHERE trial_state = 'COMPLETE' AND len([o FOR o IN objectives IF NOT isnan(o.score)]) = len(objectives)
)
SELECT study_name, trial_number, scores, trial_number = min(trial_number) OVER (PARTITION BY study_name) AS is_first
FROM eligible own
WHERE NOT EXISTS (
    FROM eligible other
    WHERE other.study_name = own.study_name
      AND other.losses[1] <= own.losses[1] AND other.losses[2] <= own.losses[2] AND other.losses[3] <= own.losses[3]
      AND other.losses != own.losses
)
