"""Jobs that analyse saved hyperparameter tuning studies."""
