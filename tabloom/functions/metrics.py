"""Model evaluation metrics as aggregate expressions, usable in any ``agg`` and with any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.scalars import clip_values, safe_divide
from tabloom.functions.sql import column

PROBABILITY_FLOOR = 1e-7


def mean_squared_error(actual: str | Column, predicted: str | Column) -> Column:
    """Compute the mean squared error (MSE)."""
    return F.avg(F.pow(column(actual) - column(predicted), 2))


def mean_absolute_error(actual: str | Column, predicted: str | Column) -> Column:
    """Compute the mean absolute error (MAE)."""
    return F.avg(F.abs(column(actual) - column(predicted)))


def r_squared(actual: str | Column, predicted: str | Column) -> Column:
    """Compute the coefficient of determination, or null if the actual values are constant."""
    actual = column(actual)
    return F.when(
        F.min(actual) < F.max(actual),
        1 - safe_divide(mean_squared_error(actual, predicted), F.var_pop(actual)),
    )


def strict_log1p(value: str | Column) -> Column:
    """Compute ln(1 + value), failing on negative values because ``log1p`` can return nulls that averages skip."""
    value = column(value)
    return F.when(
        value < 0, F.raise_error("Log-scale errors need values of 0 or more")
    ).otherwise(F.log1p(value))


def mean_squared_log_error(actual: str | Column, predicted: str | Column) -> Column:
    """Compute the mean squared logarithmic error (MSLE), using ln(1 + value)."""
    return mean_squared_error(strict_log1p(actual), strict_log1p(predicted))


def rmsle(actual: str | Column, predicted: str | Column) -> Column:
    """Compute the root mean squared logarithmic error (RMSLE)."""
    return F.sqrt(mean_squared_log_error(actual, predicted))


def log_loss(label: str | Column, probability: str | Column) -> Column:
    """Compute the mean binary cross-entropy, clipping probabilities to avoid log(0)."""
    clipped = clip_values(probability, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return -F.avg(
        F.log(F.when(column(label) == 1, clipped).when(column(label) == 0, 1 - clipped))
    )


def accuracy(label: str | Column, probability: str | Column) -> Column:
    """Compute binary classification accuracy, predicting class 1 for probabilities above 0.5."""
    return F.avg(((column(probability) > 0.5) == (column(label) == 1)).cast("double"))


def f_beta(
    tp: str | Column, fp: str | Column, fn: str | Column, beta: float = 1.0
) -> Column:
    """Compute the F-beta score from true positive, false positive and false negative counts.

    Recall is weighted ``beta`` times as much as precision. The score is 0 if the denominator is 0.
    """
    weighted_tp = column(tp) * (1.0 + beta**2)
    return safe_divide(
        weighted_tp, weighted_tp + column(fn) * float(beta**2) + column(fp), 0.0
    )
