"""Logistic regression on bags of token ids, trained one epoch at a time.

The vocabulary grows with the corpus, so weights are stored in a DataFrame keyed by token and joined to blocks of bags.
Each epoch takes one conjugate-gradient step: a Newton step in the subspace spanned by the previous step and the
gradient, preconditioned by the damped Hessian diagonal. The gradient and diagonal are aggregated by token.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import SCORE
from tabloom.functions.sql import column, quote
from tabloom.models.bags import INTERCEPT, TOKEN_IDS, BagBlocks, Bags
from tabloom.models.monitor import TrainingSchedule, TrainingRun
from tabloom.operators.roc import epoch_metrics
from tabloom.runtime import create_local_dataframe, materialize
from tabloom.stages import Fitted

# Document frequency at which damping halves a token's step. Prevents overfitting to rare tokens.
DAMPING_DOCUMENTS = 30

_WEIGHT_SCHEMA = "token bigint, weight double"
_PROBABILITY = "1 / (1 + exp(-_log_odds))"
_DERIVATIVES = [
    f"{_PROBABILITY} - _label AS slope",
    f"{_PROBABILITY} * (1 - {_PROBABILITY}) AS curvature",
]
_EXAMPLE_SCHEMA = "_label double, _fitting boolean, _counted boolean, _log_odds double, _last double, _new double"


@dataclass
class TokenWeights(Fitted):
    """Model that scores ``token_ids`` using a table of one ``weight`` per ``token``. ``key`` must be unique per row."""

    weights: DataFrame
    key: str

    def _transform(self, df: DataFrame) -> DataFrame:
        key = self.key
        keyed_df = materialize(df.filter(column(self.key).isNotNull()))

        def compute_log_odds(_, bags, keys, weights):
            first_indices = np.unique(
                keys[key].combine_chunks().dictionary_encode().indices,
                return_index=True,
            )[1]
            log_odds = bags.times(weights, keys[key])
            return {
                key: keys[key].combine_chunks().take(first_indices),
                "_log_odds": log_odds[first_indices],
            }

        schema = f"{quote(key)} {dict(df.dtypes)[key]}, _log_odds double"
        log_odds_df = BagBlocks.of(keyed_df.select(key, TOKEN_IDS), key).weighed(
            self.weights, compute_log_odds, schema
        )
        return (
            keyed_df.join(log_odds_df.hint("merge"), key)
            .withColumn(SCORE, F.expr(_PROBABILITY))
            .drop("_log_odds")
        )


def _combine_weights(*terms: tuple[float, DataFrame]) -> DataFrame:
    """Return the linear combination of weight tables given as (factor, weights) pairs."""
    scaled_dfs = (
        weights.select("token", (factor * F.col("weight")).alias("weight"))
        for factor, weights in terms
    )
    return (
        reduce(DataFrame.union, scaled_dfs)
        .groupBy("token")
        .agg(F.sum("weight").alias("weight"))
    )


class _Examples(NamedTuple):
    """Labelled bags with a pending update to their stored log odds: ``new * _new + last * _last``."""

    blocks: BagBlocks
    new: float = 0.0
    last: float = 0.0

    def rows(self) -> DataFrame:
        delta = self.new * F.col("_new") + self.last * F.col("_last")
        return (
            self.blocks.rows(_EXAMPLE_SCHEMA)
            .filter("_counted")
            .withColumn("_log_odds", F.col("_log_odds") + delta)
        )

    def with_product(self, weights: DataFrame, output_col: str) -> "_Examples":
        """Apply the pending update and store dot products with ``weights`` in ``output_col``, excluding null keys."""
        step_sizes = self.new, self.last

        def update_block(bags, rows, block_weights):
            products = {
                output_col: bags.times(block_weights, rows["_key"]),
                "_counted": rows["_key"].is_valid(),
            }
            return pa.table(
                dict(zip(rows.column_names, rows.columns))
                | _update_log_odds(rows, *step_sizes)
                | products
            )

        return _Examples(self.blocks.updated(weights, update_block))


def _update_log_odds(
    rows: pa.Table, step_size: float, momentum: float
) -> dict[str, np.ndarray]:
    delta = step_size * rows["_new"].to_numpy() + momentum * rows["_last"].to_numpy()
    return {"_log_odds": rows["_log_odds"].to_numpy() + delta, "_last": delta}


def _sum_token_gradients(
    bags: Bags, rows: pa.Table, step_size: float, momentum: float
) -> dict[str, np.ndarray]:
    """Aggregate the ``gradient``, Hessian ``diagonal`` and count ``n`` by token over a block's training rows."""
    is_train = (
        rows["_fitting"].fill_null(False).to_numpy() & rows["_counted"].to_numpy()
    )
    prob = np.exp(
        -np.logaddexp(0, -_update_log_odds(rows, step_size, momentum)["_log_odds"])
    )
    gradient = np.nan_to_num(prob - rows["_label"].to_numpy()) * is_train
    hessian = prob * (1 - prob) * is_train
    per_row = {
        "gradient": gradient,
        "diagonal": hessian,
        "n": is_train.astype(np.int64),
    }
    sums = {
        name: np.append(np.zeros(len(bags.tokens), stat.dtype), stat.sum())
        for name, stat in per_row.items()
    }
    for row_indices, token_indices, values in bags.entries():
        for name, factors in zip(per_row, (values, values * values, 1)):
            np.add.at(sums[name], token_indices, factors * per_row[name][row_indices])
    sums = {"token": np.append(bags.tokens, INTERCEPT), **sums}
    return {name: stat[sums["n"] > 0] for name, stat in sums.items()}


def _scaled_gradient(examples: _Examples) -> DataFrame:
    step_sizes = (examples.new, examples.last)
    schema = "token bigint, gradient double, diagonal double, n bigint"
    partials = examples.blocks.to_frame(
        lambda _, bags, rows: _sum_token_gradients(bags, rows, *step_sizes), schema
    )
    per_token = materialize(
        partials.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in partials.columns[1:])
        )
    )
    mean_curvature = (
        per_token.filter(f"token != {INTERCEPT}")
        .selectExpr("sum(diagonal) / sum(n)")
        .first()[0]
        or 0.0
    )
    scaled = F.col("gradient") / F.greatest(
        F.col("diagonal") + DAMPING_DOCUMENTS * mean_curvature, F.lit(1e-12)
    )
    return per_token.select("token", scaled.alias("weight"))


def _descend(
    examples: _Examples, last_step: DataFrame, learning_rate: float
) -> tuple[_Examples, DataFrame]:
    """Take one step and return (updated examples, step). ``_last`` holds the previous step's change in log odds."""
    direction = _scaled_gradient(examples)
    updated = examples.with_product(direction, "_new")
    axes = ["_new", "_last"]
    agg_exprs = [f"sum(slope * {a})" for a in axes] + [
        f"sum(curvature * {a} * {b})" for a in axes for b in axes
    ]
    derivs = np.array(
        updated.rows()
        .filter("_fitting")
        .selectExpr(*axes, *_DERIVATIVES)
        .selectExpr(*agg_exprs)
        .first()
    )
    alpha, beta = (
        -learning_rate * np.linalg.lstsq(derivs[2:].reshape(2, 2), derivs[:2])[0]
    ).tolist()
    return _Examples(updated.blocks, alpha, beta), materialize(
        _combine_weights((alpha, direction), (beta, last_step))
    )


def fit_token_classifier(
    df: DataFrame,
    key: str,
    label: str,
    is_validation: Column,
    run: TrainingRun,
    schedule: TrainingSchedule,
    save: Callable[[TokenWeights], None] = lambda model: None,
) -> TokenWeights:
    """Train on the non-validation rows, record loss, accuracy and AUC per epoch, and return the best model.

    ``save`` is called with each new best model. Each epoch's weights are checkpointed to a table in the run's folder,
    and the run records that table's name.
    """
    cols = [
        column(key).alias("_key"),
        column(label).cast("double").alias("_label"),
        (~is_validation).alias("_fitting"),
    ]
    initial_state = {"_counted": F.lit(True)} | dict.fromkeys(
        ["_log_odds", "_last", "_new"], F.lit(0.0)
    )
    with BagBlocks.of(
        materialize(df.select(*cols, TOKEN_IDS)).withColumns(initial_state), "_key"
    ).kept() as blocks:
        return _train(_Examples(blocks), key, run, schedule, save)


def _train(
    base_examples: _Examples,
    key: str,
    run: TrainingRun,
    schedule: TrainingSchedule,
    save: Callable[[TokenWeights], None],
) -> TokenWeights:
    spark = run.spark
    empty_weights = create_local_dataframe(spark, [], _WEIGHT_SCHEMA)
    current_checkpoint, examples, step = None, base_examples, empty_weights

    def load_model(checkpoint):
        return TokenWeights(
            spark.read.schema(_WEIGHT_SCHEMA).parquet(
                f"{run.folder}/weights/{checkpoint}"
            ),
            key,
        )

    def train_epoch(checkpoint, learning_rate):
        nonlocal current_checkpoint, examples, step
        weights = (
            empty_weights if checkpoint is None else load_model(checkpoint).weights
        )
        if checkpoint != current_checkpoint:
            examples = base_examples.with_product(weights, "_log_odds")
        current_checkpoint, (examples, step) = uuid.uuid4().hex, _descend(
            examples, step, learning_rate
        )
        _combine_weights((1, weights), (1, step)).write.parquet(
            f"{run.folder}/weights/{current_checkpoint}"
        )
        subset_expr = "if(_fitting, 'train', 'validation') AS part"
        scored_df = examples.rows().selectExpr(
            subset_expr, "_label", f"{_PROBABILITY} AS {SCORE}"
        )
        report = sorted(epoch_metrics(scored_df, "_label", SCORE, ["part"]).collect())
        metrics = {
            f"{row.part}_{metric}": row[metric]
            for row in report
            for metric in ("loss", "accuracy", "auc")
        }
        return np.array(current_checkpoint), metrics

    return load_model(
        run.train(
            train_epoch,
            schedule,
            on_best=lambda checkpoint: save(load_model(checkpoint)),
        )
    )
