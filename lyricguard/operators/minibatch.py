"""A small neural classifier trained in mini-batches, with epochs and dropout.

An epoch is one pass over the rows: every task trains its own copy of the network
on its rows, batch by batch as they stream in, and the copies are then averaged by
their number of rows.  No task holds more than a batch, and a lost executor repeats
its tasks of the epoch with the same result.  Rows are dealt to as many tasks as
their number calls for, because many tiny copies would hardly move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricguard.functions.python_side import ship_package

#: Rows that one copy of the network trains on in an epoch.
ROWS_PER_TASK = 10_000
#: Parameters that are averaged together.
PARAMETERS_PER_GROUP = 4096


@dataclass(frozen=True)
class MiniBatchNetwork:
    """Layer sizes and training settings; the defaults suit a few epochs over a small sample."""

    layers: tuple[int, ...]
    batch_size: int = 64
    epochs: int = 5
    rate: float = 5e-4
    dropout: float = 0.3
    seed: int = 42

    def start(self) -> np.ndarray:
        """First weights and, behind them, Adam's two running means."""
        rng = np.random.default_rng(self.seed)
        shapes = zip(self.layers, self.layers[1:])
        weights = [np.vstack([rng.normal(0, np.sqrt(2 / a), (a, b)), np.zeros((1, b))]).ravel() for a, b in shapes]
        flat = np.concatenate(weights)
        return np.concatenate([flat, np.zeros(2 * len(flat))])

    def matrices(self, weights: np.ndarray) -> list[np.ndarray]:
        """One matrix per layer, its last row the bias."""
        found, at = [], 0
        for a, b in zip(self.layers, self.layers[1:]):
            found.append(weights[at : at + (a + 1) * b].reshape(a + 1, b))
            at += (a + 1) * b
        return found

    def probabilities(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        *hidden, last = self.matrices(weights)
        for matrix in hidden:
            rows = np.maximum(rows @ matrix[:-1] + matrix[-1], 0)
        return _softmax(rows @ last[:-1] + last[-1])

    def step(self, state: np.ndarray, rows: np.ndarray, labels: np.ndarray, number: int, rng: np.random.Generator) -> None:
        """One Adam step on a batch, in place."""
        weights, mean, square = np.split(state, 3)
        matrices, inputs, masks = self.matrices(weights), [rows], []
        for matrix in matrices[:-1]:
            out = inputs[-1] @ matrix[:-1] + matrix[-1]
            masks.append((out > 0) * (rng.random(out.shape) >= self.dropout) / (1 - self.dropout))
            inputs.append(out * masks[-1])
        error = _softmax(inputs[-1] @ matrices[-1][:-1] + matrices[-1][-1])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = []
        for layer in reversed(range(len(matrices))):
            slopes.append(np.vstack([inputs[layer].T @ error, error.sum(axis=0)]).ravel())
            if layer:
                error = (error @ matrices[layer][:-1].T) * masks[layer - 1]
        slope = np.concatenate(slopes[::-1])
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        weights -= self.rate * (mean / (1 - 0.9**number)) / (np.sqrt(square / (1 - 0.999**number)) + 1e-8)

    def fit(self, rows: DataFrame, features_col: str = "embedding", label_col: str = "label") -> np.ndarray | None:
        """Weights fitted to ``rows``; null when there are none.  Labels are class numbers, of which any may be absent."""
        ship_package(rows.sparkSession)
        count = rows.count()
        if not count:
            return None
        data = rows.select(F.col(features_col), F.col(label_col).cast("int"))
        data = data.coalesce(-(-count // ROWS_PER_TASK))
        state, steps = self.start(), 0
        for epoch in range(self.epochs):
            state, done = self._epoch(data, state, steps, epoch)
            steps += done
        return np.split(state, 3)[0]

    def _epoch(self, data: DataFrame, state: np.ndarray, steps: int, epoch: int) -> tuple[np.ndarray, int]:
        shared = data.sparkSession.sparkContext.broadcast(state)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, number, seen = shared.value.copy(), steps, 0
            rng = np.random.default_rng([self.seed, epoch, TaskContext.get().partitionId()])
            for batch in batches:
                values = np.stack(batch.column(0).to_numpy(zero_copy_only=False)) if len(batch) else np.zeros((0, 1))
                labels = batch.column(1).to_numpy(zero_copy_only=False)
                for at in range(0, len(labels), self.batch_size):
                    number += 1
                    part = slice(at, at + self.batch_size)
                    self.step(own, values[part].astype(np.float64), labels[part], number, rng)
                seen += len(labels)
            if seen:
                groups = np.array_split(own * seen, -(-len(own) // PARAMETERS_PER_GROUP))
                n = len(groups)
                columns = [range(n), [seen] * n, [number - steps] * n, groups]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def add(key: tuple, copies: pd.DataFrame) -> pd.DataFrame:
            total = np.sum(np.stack(copies["parameters"]), axis=0)
            return pd.DataFrame([(key[0], copies["seen"].sum(), copies["steps"].max(), total)], columns=names)

        names = ["place", "seen", "steps", "parameters"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.float64())]
        schema = "place int, seen long, steps long, parameters array<double>"
        copies = data.mapInArrow(train, schema)
        found = sorted(copies.groupBy("place").applyInPandas(add, schema).collect())
        shared.unpersist()
        return np.concatenate([np.asarray(row.parameters) / row.seen for row in found]), found[0].steps

    def predicted(self, weights: np.ndarray, features: Column) -> Column:
        """The likeliest class number of each row."""

        @F.pandas_udf("int")
        def classify(values: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(weights, np.stack(values).astype(np.float64)).argmax(axis=1), dtype="int32")

        return classify(features)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)
