"""Base classes for implementing ``pyspark.ml`` stages as dataclasses.

Fitting a ``Learner`` returns a ``Fitted``, and both can be used in a ``Pipeline``. A fitted stage is persisted
by serialising its fields to JSON, either on its own or as part of a ``PipelineModel``.
"""

from collections.abc import Iterable
from dataclasses import fields

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tabloom.sources.files import (
    complete_subfolders,
    next_subfolder_number,
    read_json,
    write_bytes,
    write_json,
)

_METADATA = "metadata/stage.json"


class Learner(Estimator):
    """Base class for estimators configured through dataclass fields. Subclasses implement ``_fit``."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Fitted(Model, MLReadable, MLWritable):
    """Base class for models that store fitted state in dataclass fields. Subclasses implement ``_transform``.

    Fields can be JSON-serialisable values, DataFrames or nested stages. State that grows with the data belongs in a
    DataFrame field, which is saved as Parquet.
    """

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _DataclassWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassReader(cls)


class _DataclassWriter(MLWriter):
    def __init__(self, stage: Fitted):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self.stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "values": {},
            "tables": [],
            "stages": [],
        }
        for field in fields(self.stage):
            value = getattr(self.stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                metadata["tables"].append(field.name)
            elif isinstance(value, Transformer):
                value.save(f"{path}/{field.name}")
                metadata["stages"].append(field.name)
            else:
                metadata["values"][field.name] = value
        write_json(self.sparkSession, f"{path}/{_METADATA}", metadata)


class _DataclassReader(MLReader):
    def __init__(self, kind: type[Fitted]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Fitted:
        spark = self.sparkSession
        metadata = read_json(spark, f"{path}/{_METADATA}")
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        stages = {
            name: _read_stage(spark, f"{path}/{name}") for name in metadata["stages"]
        }
        return self.kind(**metadata["values"], **tables, **stages)


def _read_stage(spark: SparkSession, path: str) -> Transformer:
    return DefaultParamsReader.loadParamsInstance(path, spark)


def save_stage(spark: SparkSession, stage: Transformer, model_dir: str) -> None:
    """Save a stage or ``PipelineModel`` as a new version in ``model_dir``. Previous versions remain readable."""
    version_dir = f"{model_dir}/{next_subfolder_number(spark, model_dir):06d}"
    stage.save(version_dir)
    write_bytes(spark, f"{version_dir}/_SUCCESS", b"")


def is_saved(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a fully written version."""
    return any(complete_subfolders(spark, model_dir))


def load_stage(spark: SparkSession, model_dir: str) -> Transformer:
    """Load the latest fully written version, resolving its class from the saved metadata."""
    version_dir = next(complete_subfolders(spark, model_dir), None)
    if version_dir is None:
        raise FileNotFoundError(f"No saved model in {model_dir}")
    return _read_stage(spark, version_dir)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing required columns, such as those a stage was fitted on."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"The input lacks the columns {missing_cols}")
