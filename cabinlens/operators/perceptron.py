"""Multilayer perceptrons fitted by matrix products over blocks of rows.

The network, loss and first weights are those of Spark's ``MultilayerPerceptronClassifier``: sigmoid
hidden layers, a softmax output and mean log loss, lowered by L-BFGS.  Each step takes one pass over
packed rows, of which only the loss and the gradient come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Rows multiplied at a time.
BLOCK = 1024
# Earlier steps from which the curvature is taken.
_MEMORY = 10


def _layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and offsets of each layer, as views of one vector in Spark's order."""
    found, at = [], 0
    for before, after in zip(sizes, sizes[1:]):
        end = at + before * after
        found.append((weights[at:end].reshape(before, after), weights[end : end + after]))
        at = end + after
    return found


def _add(x: np.ndarray, y: np.ndarray, layers: list, sums: list) -> float:
    """Add the gradient over some rows to ``sums``; returns their loss."""
    inputs = [x]
    for matrix, offset in layers[:-1]:
        inputs.append(1 / (1 + np.exp(-np.clip(inputs[-1] @ matrix + offset, -80, 80))))
    out = inputs[-1] @ layers[-1][0] + layers[-1][1]
    out -= out.max(1, keepdims=True)
    slope, rows = np.exp(out), np.arange(len(y))
    total = slope.sum(1, keepdims=True)
    loss = float((np.log(total[:, 0]) - out[rows, y]).sum(dtype=float))
    slope /= total
    slope[rows, y] -= 1
    for place in reversed(range(len(layers))):
        sums[place][0][:] += inputs[place].T @ slope
        sums[place][1][:] += slope.sum(0)
        if place:
            slope = (slope @ layers[place][0].T) * inputs[place] * (1 - inputs[place])
    return loss


def _lowest(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """L-BFGS steps until the loss settles."""
    value, slope = loss(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = -slope, []
        for s, y in reversed(past):
            shares.append(s @ way / (s @ y))
            way = way - shares[-1] * y
        way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1e-12, np.linalg.norm(slope)))
        for (s, y), share in zip(past, reversed(shares)):
            way = way + (share - y @ way / (s @ y)) * s
        length, falls = 1.0, slope @ way
        trial, found = loss(w + way)
        while not trial <= value + 1e-4 * length * falls and length > 1e-6:
            length /= 2
            trial, found = loss(w + length * way)
        if not trial < value:
            break
        change, bend = length * way, found - slope
        if change @ bend > 1e-12:
            past = [*past, (change, bend)][-_MEMORY:]
        settled = value - trial <= tolerance * max(abs(value), abs(trial), 1e-12)
        w, value, slope = w + change, trial, found
        if settled:
            break
    return w


def fit(estimator: MultilayerPerceptronClassifier, data: DataFrame) -> MultilayerPerceptronClassificationModel:
    """The estimator's model of ``data``, a stock one."""
    sizes, spark = estimator.getLayers(), data.sparkSession
    columns = [estimator.getFeaturesCol(), estimator.getLabelCol()]
    # Without any step Spark's own learner returns its first weights, or those that it is given.
    one = spark.createDataFrame([(Vectors.dense([0.0] * sizes[0]), 0.0)], columns)
    still = estimator.copy({estimator.maxIter: 0})
    start = still.fit(one).weights.toArray()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                x, y = whole.slice(at, BLOCK).columns
                x, y = x.flatten().to_numpy(zero_copy_only=False), y.to_numpy(zero_copy_only=False)
                yield pa.record_batch({"x": [x.astype(np.float32).tobytes()], "y": [y.astype(np.uint8).tobytes()]})

    blocks = data.select(vector_to_array(columns[0]), F.col(columns[1]).cast("double")).mapInArrow(pack, "x binary, y binary")
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        layers = _layers(weights.astype(np.float32), sizes)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights) + 2)
            sums = _layers(total[2:], sizes)
            for batch in batches:
                for x, y in zip(*batch.columns):
                    y = np.frombuffer(y.as_buffer(), np.uint8)
                    total[0] += len(y)
                    total[1] += _add(np.frombuffer(x.as_buffer(), np.float32).reshape(len(y), -1), y, layers, sums)
            yield pa.record_batch({"sums": [total.tobytes()]})

        total = blocks.mapInArrow(add, "sums binary").rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add)
        return total[1] / max(1, total[0]), total[2:] / max(1, total[0])

    try:
        weights = _lowest(loss, start, estimator.getMaxIter(), estimator.getTol())
    finally:
        blocks.unpersist()
    model = still.copy({still.initialWeights: Vectors.dense(weights)}).fit(one)
    model.clear(model.initialWeights)
    model.set(model.maxIter, estimator.getMaxIter())
    return model
