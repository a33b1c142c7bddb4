"""The mini-batch network: its slopes, one-class data and accuracy, on numbers made up for the test."""

import math

import numpy as np
from pyspark.sql import functions as F

from lyricguard.operators import minibatch
from lyricguard.operators.minibatch import MiniBatchNetwork

ROWS = "song_id long, label int, embedding array<float>"


def rows_of(spark, labels, seed=1):
    rng = np.random.default_rng(seed)
    values = [(i, label, (rng.normal(0, 0.4, 6) + (1 if label else -1)).tolist()) for i, label in enumerate(labels)]
    return spark.createDataFrame(values, ROWS).repartition(5)


def accuracy(network, weights, rows):
    return rows.select(F.avg((network.predicted(weights, F.col("embedding")) == F.col("label")).cast("int"))).first()[0]


def test_a_step_follows_the_slope():
    network = MiniBatchNetwork((4, 3, 2), dropout=0.0, rate=1e-6)
    rng = np.random.default_rng(2)
    rows, labels, state = rng.normal(size=(9, 4)), rng.integers(0, 2, 9), network.start()

    def loss(weights):
        return -np.log(network.probabilities(weights, rows)[np.arange(9), labels]).mean()

    weights = np.split(state, 3)[0].copy()
    network.step(state, rows, labels, 1, rng)
    slope = np.split(state, 3)[1] * 10
    for i in range(len(weights)):
        moved = np.eye(len(weights))[i] * 1e-6
        assert math.isclose((loss(weights + moved) - loss(weights - moved)) / 2e-6, slope[i], abs_tol=1e-5)


def test_copies_are_averaged_and_learn(spark, monkeypatch):
    rows = rows_of(spark, [int(i % 3 == 0) for i in range(600)])
    network = MiniBatchNetwork((6, 8, 2), rate=0.01)
    assert accuracy(network, network.fit(rows), rows) > 0.95
    monkeypatch.setattr(minibatch, "ROWS_PER_TASK", 150)
    weights = network.fit(rows)
    assert accuracy(network, weights, rows) > 0.9
    assert np.array_equal(weights, network.fit(rows))


def test_one_class_and_no_rows(spark):
    network = MiniBatchNetwork((6, 8, 2), rate=0.01, epochs=20)
    for label in (0, 1):
        rows = rows_of(spark, [label] * 200)
        assert accuracy(network, network.fit(rows), rows) == 1.0
    assert network.fit(rows_of(spark, [1]).where("label = 0")) is None
