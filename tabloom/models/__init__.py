"""Model fitting, cross-validation and hyperparameter search.

Every model reads an ``array<double>`` column named ``features`` and adds a column named ``score``: the predicted value
for a regressor, or the probability of class 1 for a binary classifier.
"""
