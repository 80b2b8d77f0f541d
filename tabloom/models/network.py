"""Dense networks, trained with MLlib's multilayer perceptron or, on polynomial terms, from per-task gradient sums."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import Column, DataFrame

from tabloom.features.expand import PolynomialFeaturesModel
from tabloom.functions.arrays import FEATURES, SCORE, get_feature_count
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.metrics import log_loss
from tabloom.functions.sql import quote
from tabloom.models.lbfgs import minimise
from tabloom.models.mllib import CLASSIFIER_COLUMNS, MllibModel, labelled_vectors
from tabloom.models.monitor import TrainingSchedule, TrainingRun
from tabloom.models.term_network import TermExamples, PolynomialNetworkModel
from tabloom.runtime import create_local_dataframe
from tabloom.sources.files import record_or_validate_settings
from tabloom.stages import Fitted, Learner

# MLlib caches rows in dense blocks. Megabyte-sized blocks use more heap than Spark accounts for, so keep them small.
BLOCK_VALUES = 16_384
MIN_BLOCK_ROWS = 16


def halving_widths(first_width: int, n_layers: int, minimum: int = 1) -> list[int]:
    """Return hidden layer widths that halve at each layer without going below ``minimum``."""
    widths = [first_width]
    while len(widths) < n_layers:
        widths.append(max(minimum, round(widths[-1] / 2)))
    return widths


@dataclass
class DenseClassifier(Learner):
    """A multilayer perceptron with the given ``hidden`` layer widths, trained for ``steps`` iterations.

    Labels are zero-based class indices. If ``n_classes`` is set, the score is an array of per-class probabilities.
    """

    label: str
    hidden: Sequence[int]
    steps: int
    n_classes: int | None = None
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> MllibModel:
        return self._train(df, get_feature_count(df), maxIter=self.steps)

    def fit_monitored(
        self,
        df: DataFrame,
        is_validation: Column,
        run: TrainingRun,
        schedule: TrainingSchedule,
        solver: str = "gd",
        stop_after: int | None = None,
    ) -> MllibModel:
        """Train on the non-validation rows in epochs of ``steps`` iterations and keep the best epoch's weights.

        The ``"gd"`` solver uses the schedule's learning rate; ``"l-bfgs"`` chooses its own step sizes.
        """
        n_features = get_feature_count(df)
        self._pin(run, schedule, n_features, solver)

        def train_epoch(weights, rate):
            model = self._train(
                df.filter(~is_validation),
                n_features,
                weights,
                maxIter=self.steps,
                solver=solver,
                stepSize=rate,
            )
            return model.model.weights.toArray(), self._losses(model, df, is_validation)

        return self._from_weights(
            df, n_features, run.train(train_epoch, schedule, stop_after)
        )

    def fit_on_terms(
        self, df: DataFrame, poly_model: PolynomialFeaturesModel
    ) -> PolynomialNetworkModel:
        """Fit the same network as ``fit(poly_model.transform(df))`` without materialising the expanded features."""
        return self._term_trainer(df, poly_model)(None)

    def fit_monitored_on_terms(
        self,
        df: DataFrame,
        poly_model: PolynomialFeaturesModel,
        is_validation: Column,
        run: TrainingRun,
        schedule: TrainingSchedule,
    ) -> PolynomialNetworkModel:
        """Train like ``fit_monitored`` with ``"l-bfgs"``, on polynomial terms that are never materialised."""
        self._pin(run, schedule, len(poly_model.terms()), "l-bfgs")
        train = self._term_trainer(df.filter(~is_validation), poly_model)

        def train_epoch(weights, _):
            model = train(weights)
            return np.array(model.weights), self._losses(model, df, is_validation)

        return self._on_terms(poly_model, run.train(train_epoch, schedule))

    def _term_trainer(
        self, df: DataFrame, poly_model: PolynomialFeaturesModel
    ) -> Callable[[np.ndarray | None], PolynomialNetworkModel]:
        """Return a function that runs ``steps`` iterations from the given weights, or from seeded initial weights."""
        n_terms = len(poly_model.terms())
        examples = TermExamples.of(
            df, self.label, poly_model, self._block_rows(n_terms)
        )
        objective = partial(examples.loss_and_gradient, widths=self._widths(n_terms))

        def train(weights):
            initial_weights = (
                self._from_weights(df, n_terms, None).model.weights.toArray()
                if weights is None
                else weights
            )
            return self._on_terms(
                poly_model, minimise(objective, initial_weights, self.steps)
            )

        return train

    def _on_terms(
        self, poly_model: PolynomialFeaturesModel, weights: np.ndarray
    ) -> PolynomialNetworkModel:
        return PolynomialNetworkModel(
            poly_model,
            self._widths(len(poly_model.terms())),
            weights.tolist(),
            bool(self.n_classes),
        )

    def _widths(self, n_features: int) -> list[int]:
        return [n_features, *self.hidden, self.n_classes or 2]

    def _block_rows(self, n_features: int) -> int:
        return max(MIN_BLOCK_ROWS, BLOCK_VALUES // max(self._widths(n_features)))

    def _pin(
        self, run: TrainingRun, schedule: TrainingSchedule, n_features: int, solver: str
    ) -> None:
        settings = asdict(self) | {
            "width": n_features,
            "solver": solver,
            "learning_rate": schedule.learning_rate,
        }
        record_or_validate_settings(
            run.spark, f"{run.folder}/settings.json", **settings
        )

    def _losses(
        self, model: Fitted, df: DataFrame, is_validation: Column
    ) -> dict[str, float]:
        losses = dict(
            model.transform(df)
            .groupBy(is_validation)
            .agg(log_loss(self.label, SCORE))
            .collect()
        )
        return {"train_loss": losses[False], "validation_loss": losses[True]}

    def _from_weights(
        self, df: DataFrame, n_features: int, weights: np.ndarray | None
    ) -> MllibModel:
        """Build a model from weights with a zero-iteration fit, as MLlib has no constructor for a trained network."""
        dummy_df = create_local_dataframe(
            df.sparkSession,
            [([0.0] * n_features, 0)],
            f"{FEATURES} array<double>, {quote(self.label)} int",
        )
        return self._train(dummy_df, n_features, weights, maxIter=0, solver="gd")

    def _train(
        self,
        df: DataFrame,
        n_features: int,
        weights: np.ndarray | None = None,
        **params,
    ) -> MllibModel:
        n_outputs = self.n_classes or 2
        estimator = MultilayerPerceptronClassifier(
            **CLASSIFIER_COLUMNS,
            **params,
            layers=self._widths(n_features),
            seed=self.seed,
        ).setBlockSize(self._block_rows(n_features))
        if weights is not None:
            estimator.setInitialWeights(weights)
        model = estimator.fit(labelled_vectors(df, self.label, n_outputs))
        return MllibModel(
            model, n_features, "_chances" if self.n_classes else "_chances[1]"
        )
