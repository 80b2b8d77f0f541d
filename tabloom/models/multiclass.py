"""One-vs-rest multiclass classification using binary classifiers."""

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import SCORE
from tabloom.functions.sql import column
from tabloom.models.validation import fit_concurrently
from tabloom.stages import Fitted, Learner


@dataclass
class OneVsRestScorer(Fitted):
    """Score rows with an array containing the score from each class's binary model."""

    models: PipelineModel

    def _transform(self, df: DataFrame) -> DataFrame:
        score_cols = [
            f"_class_{class_idx}" for class_idx in range(len(self.models.stages))
        ]
        for score_col, model in zip(score_cols, self.models.stages):
            df = model.transform(df).withColumnRenamed(SCORE, score_col)
        return df.withColumn(SCORE, F.array(*score_cols)).drop(*score_cols)


@dataclass
class OneVsRestClassifier(Learner):
    """Fit a ``binary`` classifier once per class. Its label column must hold zero-based class indices."""

    binary: Learner
    n_classes: int

    def _fit(self, df: DataFrame) -> OneVsRestScorer:
        def fit_binary(class_idx):
            binary_df = df.withColumn(
                "_in_class", (column(self.binary.label) == class_idx).cast("int")
            )
            return replace(self.binary, label="_in_class").fit(binary_df)

        return OneVsRestScorer(
            PipelineModel(fit_concurrently(df, fit_binary, range(self.n_classes)))
        )
