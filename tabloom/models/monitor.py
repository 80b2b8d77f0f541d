"""Epoch-based training with loss logging, learning rate decay, early stopping and resumable checkpoints."""

import csv
import io
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from tabloom.sources.files import (
    list_names,
    write_bytes_atomically,
    read_bytes,
    write_bytes,
)

# Takes weights (initially None) and a learning rate; returns new weights and metrics, including ``validation_loss``.
TrainEpoch = Callable[
    [np.ndarray | None, float], tuple[np.ndarray, Mapping[str, float]]
]


def find_best_epoch(history: Sequence[Mapping]) -> int:
    """Return the epoch with the lowest validation loss, preferring the earliest on ties."""
    return min(history, key=lambda entry: entry["validation_loss"])["epoch"]


@dataclass(frozen=True)
class TrainingSchedule:
    """Reduce the learning rate every ``plateau`` consecutive epochs without improvement; stop after ``patience``."""

    epochs: int
    learning_rate: float = 1.0
    patience: int = 3
    plateau: int = 2
    rate_factor: float = 0.5
    min_rate: float = 1e-6

    def next_rate(self, history: Sequence[Mapping]) -> float | None:
        """Return the learning rate for the next epoch, or None if training should stop."""
        if not history:
            return self.learning_rate
        epochs_since_best = len(history) - find_best_epoch(history)
        rate = history[-1]["learning_rate"]
        if len(history) >= self.epochs or epochs_since_best >= self.patience:
            return None
        return (
            max(rate * self.rate_factor, self.min_rate)
            if epochs_since_best and epochs_since_best % self.plateau == 0
            else rate
        )


@dataclass(frozen=True)
class TrainingRun:
    """A training run whose state is checkpointed to a folder.

    Each epoch atomically writes one checkpoint with its weights and the history so far, which determines the learning
    rate and remaining patience. ``log.csv`` is rewritten from that history, so a restart never logs an epoch twice.
    A restart resumes from the last epoch's weights, or from the best epoch's if ``from_best`` is set.
    """

    spark: SparkSession
    folder: str
    from_best: bool = False

    def train(
        self,
        train_epoch: TrainEpoch,
        schedule: TrainingSchedule,
        stop_after: int | None = None,
        on_best: Callable[[np.ndarray], None] = lambda weights: None,
    ) -> np.ndarray:
        """Resume from the saved state, train up to epoch ``stop_after`` at most, and return the best epoch's weights.

        ``on_best`` is called with the weights of each new best epoch.
        """
        weights, history = self._latest()
        resumed = bool(history)
        if resumed:
            self._write_log(history)
            weights = (
                self._load(find_best_epoch(history))[0] if self.from_best else weights
            )
        while (rate := schedule.next_rate(history)) is not None and len(history) < (
            stop_after or schedule.epochs
        ):
            weights, metrics = train_epoch(weights, rate)
            history.append(
                {
                    "epoch": len(history) + 1,
                    "resumed": resumed,
                    "learning_rate": rate,
                    **metrics,
                }
            )
            if find_best_epoch(history) == len(history):
                on_best(weights)
            buffer = io.BytesIO()
            np.savez(buffer, weights=weights, history=json.dumps(history))
            write_bytes_atomically(
                self.spark, self._path(len(history)), buffer.getvalue()
            )
            self._write_log(history)
        return self._load(find_best_epoch(history))[0]

    def history(self) -> list[dict]:
        """Return one entry per completed epoch."""
        return self._latest()[1]

    def _path(self, epoch: int) -> str:
        return f"{self.folder}/epochs/{epoch:06d}.npz"

    def _latest(self) -> tuple[np.ndarray | None, list[dict]]:
        n_completed = len(list_names(self.spark, f"{self.folder}/epochs"))
        return self._load(n_completed) if n_completed else (None, [])

    def _load(self, epoch: int) -> tuple[np.ndarray, list[dict]]:
        checkpoint = np.load(io.BytesIO(read_bytes(self.spark, self._path(epoch))))
        return checkpoint["weights"], json.loads(checkpoint["history"].item())

    def _write_log(self, history: Sequence[Mapping]) -> None:
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, list(history[0]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(history)
        write_bytes(self.spark, f"{self.folder}/log.csv", buffer.getvalue().encode())
