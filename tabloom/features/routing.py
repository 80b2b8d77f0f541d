"""Apply a separate encoder to each group of columns and assemble the outputs into one named feature array."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame

from tabloom.functions.arrays import FEATURES, feature_array
from tabloom.runtime import map_concurrently
from tabloom.stages import Fitted, Learner, require_columns


@dataclass
class Passthrough(Fitted):
    """Pass numeric columns through unchanged."""

    outputs: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.outputs)
        return df


@dataclass
class RoutedFeatures(Fitted):
    """Apply the fitted stages and assemble ``columns`` into ``features``. ``names`` holds the feature names."""

    routes: PipelineModel
    columns: list[str]
    names: list[str]

    def keeping(self, names: Sequence[str]) -> "RoutedFeatures":
        """Return a copy that assembles only the given features, in the given order."""
        return replace(
            self,
            columns=[self.columns[self.names.index(name)] for name in names],
            names=list(names),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.routes.transform(df).withColumn(
            FEATURES, feature_array(self.columns)
        )


@dataclass
class ColumnTransformer(Learner):
    """Fit independent stages concurrently, each scanning only its own columns. Features follow the stage order.

    Each entry in ``routes`` is an estimator or a fitted model. Its model must list its output columns in ``outputs``.
    """

    routes: Sequence[Learner | Fitted]

    def _fit(self, df: DataFrame) -> RoutedFeatures:
        models = map_concurrently(
            df.sparkSession,
            lambda stage: stage.fit(df) if isinstance(stage, Estimator) else stage,
            self.routes,
        )
        columns = [name for model in models for name in model.outputs]
        feature_names = [
            name for model in models for name in getattr(model, "labels", model.outputs)
        ]
        return RoutedFeatures(PipelineModel(models), columns, feature_names)
