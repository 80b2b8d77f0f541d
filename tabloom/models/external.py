"""Batch inference with externally trained neural networks."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType

from tabloom.functions.sql import column
from tabloom.runtime import collect_bounded

MAX_EMBEDDINGS = 1_000_000

# Called once per Python worker. Returns a function that maps a matrix of token ids to one probability per row.
NetworkLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]


def network_score(
    token_ids: str | Column, length: int, loader: NetworkLoader, batch_size: int = 128
) -> Column:
    """Return the network's prediction for each array of exactly ``length`` token ids."""
    score_udf = predict_batch_udf(
        loader,
        return_type=DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=[[length]],
    )
    return score_udf(column(token_ids))


def pooled_embedding_network(
    embeddings: DataFrame, head: Sequence[float]
) -> NetworkLoader:
    """Return a loader for a network that mean-pools token embeddings, then applies ReLU and a logistic ``head``.

    ``embeddings`` has one ``embedding`` per ``piece_id``.
    """
    rows = sorted(
        collect_bounded(
            embeddings.select("piece_id", "embedding"), MAX_EMBEDDINGS, "embeddings"
        )
    )
    piece_ids = np.array([row.piece_id for row in rows])
    embedding_matrix = np.array([row.embedding for row in rows])
    weights = np.array(head, dtype=float)

    def predict(token_ids):
        pooled = embedding_matrix[np.searchsorted(piece_ids, token_ids)].mean(axis=1)
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0.0) * weights).sum(axis=1)))

    return lambda: predict


def onnx_network(model_bytes: bytes) -> NetworkLoader:
    """Return a loader for a serialized ONNX model with one 64-bit token id input. Executors need ``onnxruntime``."""

    def load():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_bytes, options)
        input_name = session.get_inputs()[0].name
        return (
            lambda token_ids: session.run(None, {input_name: token_ids})[0]
            .reshape(len(token_ids))
            .astype(float)
        )

    return load
