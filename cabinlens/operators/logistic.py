"""Many binomial logistic regressions over the same rows, fitted together.

A search fits one model per setting and fold.  Here one pass over the rows serves them all: it adds
up every model's loss, gradient and curvature as matrix products, and a few numbers per model are
left to take its next Newton step from.  The objective is that of Spark's ``LogisticRegression``:
mean log loss plus an elastic net on the coefficients of features scaled to unit deviation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Rows multiplied at a time.
BLOCK = 4096
# Steps that lower a mean loss by less than this end a fit.
_SETTLED = 1e-9


def packed(data: DataFrame, features: str = "features", label: str = "label", fold: str | None = None) -> DataFrame:
    """The rows in persisted blocks, each with its features and a last column of ones, its labels and its folds.

    Every pass reads them all, and a block costs it no more than a row would.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                x, y, k = whole.slice(start, BLOCK).columns
                x = x.flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
                columns = {"x": np.hstack([x, np.ones((len(x), 1))]), "y": y.to_numpy(zero_copy_only=False), "fold": k.to_numpy(zero_copy_only=False)}
                yield pa.record_batch({name: [column.tobytes()] for name, column in columns.items()})

    rows = data.select(vector_to_array(features), F.col(label).cast("double"), (F.col(fold) if fold else F.lit(0)).cast("int"))
    return rows.mapInArrow(pack, "x binary, y binary, fold binary").persist(StorageLevel.MEMORY_AND_DISK)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for x, y, fold in zip(*batch.columns):
            y = np.frombuffer(y.as_buffer())
            yield np.frombuffer(x.as_buffer()).reshape(len(y), -1), y, np.frombuffer(fold.as_buffer(), np.int32)


def _sums(rows: DataFrame, weights: np.ndarray, of: np.ndarray, left_out: np.ndarray, bends: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """Number of rows, loss, gradient and, if asked for, Hessian of each model outside the fold that it leaves out.

    ``weights`` holds distinct vectors, and ``of`` says which one each model has.  Sums are taken
    by fold once per vector, so models that share one cost no more than one.
    """
    width, upper = weights.shape[1], np.triu_indices(weights.shape[1])
    folds = np.unique(np.append(left_out, -1))
    shared = len(weights) < len(of)

    def add(batches):
        total = np.zeros((len(folds) if shared else 1, len(weights), 2 + width + (len(upper[0]) if bends else 0)))
        for x, y, fold in _blocks(batches):
            parts = [(np.flatnonzero(fold == k) if k >= 0 else np.flatnonzero(~np.isin(fold, folds)), total[i], 1.0) for i, k in enumerate(folds)] if shared else [(slice(None), total[0], fold[:, None] != left_out)]
            for some, sums, inside in parts:
                xs, ys = x[some], y[some, None]
                margin = xs @ weights.T
                small = np.exp(-np.abs(margin))
                p = np.where(margin >= 0, 1, small) / (1 + small)
                sums[:, 0] += (inside * np.ones_like(p)).sum(0)
                sums[:, 1] += ((np.log1p(small) + np.maximum(margin, 0) - ys * margin) * inside).sum(0)
                sums[:, 2 : 2 + width] += ((p - ys) * inside).T @ xs
                if bends:
                    # One small product a model takes far less time than those of all pairs of features.
                    for own, curve in zip(sums, (p * (1 - p) * inside).T):
                        own[2 + width :] += ((xs * curve[:, None]).T @ xs)[upper]
        yield pa.record_batch({"sums": [total.tobytes()]})

    parts = rows.mapInArrow(add, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]))
    total = parts.treeReduce(np.add).reshape(-1, len(weights), 2 + width + (len(upper[0]) if bends else 0))
    if shared:
        own = total[np.searchsorted(folds, left_out), of] * (left_out >= 0)[:, None]
        total = total.sum(0)[of] - own
    else:
        total = total[0]
    hessian = None
    if bends:
        hessian = np.zeros((len(of), width, width))
        hessian[:, upper[0], upper[1]] = hessian[:, upper[1], upper[0]] = total[:, 2 + width :]
    return total[:, 0], total[:, 1], total[:, 2 : 2 + width], hessian


def _newton_targets(w: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Where each model's quadratic approximation plus its elastic net is least.

    Coordinate descent finds which coefficients are not zero, and their signs; given these, the
    least point solves a linear system.
    """
    width = w.shape[1]
    bends = hessian + (l2 + 1e-12)[:, None] * np.eye(width)
    aim = np.einsum("mij,mj->mi", hessian, w) - gradient
    target = w.copy()
    for _ in range(100):
        slope = aim - np.einsum("mij,mj->mi", bends, target)
        most = 0.0
        for _ in range(5):
            for j in range(width):
                pull = slope[:, j] + bends[:, j, j] * target[:, j]
                change = np.sign(pull) * np.maximum(np.abs(pull) - l1[:, j], 0) / bends[:, j, j] - target[:, j]
                slope -= bends[:, j] * change[:, None]
                target[:, j] += change
                most = max(most, np.abs(change).max())
        if most < 1e-9:
            break
        used = target != 0
        system = np.where(used[:, :, None] & used[:, None], bends, np.eye(width))
        exact = np.linalg.solve(system, np.where(used, aim - l1 * np.sign(target), 0)[:, :, None])[:, :, 0]
        kept = ((np.sign(exact) == np.sign(target)) | (l1 == 0)).all(1)
        target[kept] = exact[kept]
    return target


def fit_together(data: DataFrame, settings: Sequence[tuple[float, float]], folds: int, passes: int, features: str = "features", label: str = "label", fold: str | None = None) -> np.ndarray:
    """Coefficients and, last, the intercept by fold left out and (regParam, elasticNetParam).

    The models of all rows come last.  They are fitted first; from there it is a short way to those
    that leave out one fold.
    """
    rows = packed(data, features, label, fold)
    try:
        return fit_packed(rows, settings, folds, passes)
    finally:
        rows.unpersist()


def fit_packed(rows: DataFrame, settings: Sequence[tuple[float, float]], folds: int, passes: int) -> np.ndarray:
    """The same from blocks of :func:`packed`, which are read once per step."""
    sizes = rows.select(F.length("x") / F.length("y")).first()
    width, count = int(sizes[0]), len(settings)
    left_out = np.repeat([*range(folds), -1], count)
    # At weights of zero every row bends the loss by a quarter, which gives the deviations too.
    n, loss, gradient, hessian = _sums(rows, np.zeros((1, width)), np.zeros(len(left_out), dtype=int), left_out)
    n = np.maximum(n, 1)
    moments = 4 * hessian / n[:, None, None]
    squares = np.diagonal(moments, axis1=1, axis2=2)
    scale = np.sqrt(np.maximum(squares - moments[:, :, -1] ** 2, 0) * (n / np.maximum(n - 1, 1))[:, None])
    scale[scale < 1e-7 * np.sqrt(squares)] = 0
    scale[:, -1] = 1
    # Features without any deviation get no coefficient.
    unit = np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)
    reg, mix = np.tile(np.array(settings, dtype=float), (folds + 1, 1)).T
    penalised = np.arange(width) < width - 1
    l1, l2 = np.outer(reg * mix, penalised), np.outer(reg * (1 - mix), penalised)

    def improve(these: slice, w: np.ndarray, slopes: np.ndarray, bends: np.ndarray, renew: bool) -> np.ndarray:
        """Newton steps for some models from scaled weights ``w`` until no loss falls any more."""
        own, size, a, b = unit[these], n[these], l1[these], l2[these]
        every = np.arange(len(w))

        def target(start, slopes, bends):
            return _newton_targets(start, slopes * own / size[:, None], bends * own[:, :, None] * own[:, None] / size[:, None, None], a, b)

        best, settled = np.full(len(w), np.inf), np.zeros(len(w), dtype=bool)
        trial = target(w, slopes, bends)
        for _ in range(passes):
            _, loss, slopes, newer = _sums(rows, trial * own, every, left_out[these], renew)
            bends = newer if renew else bends
            found = loss / size + (a * np.abs(trial) + b * trial**2 / 2).sum(1)
            better, gain = found <= best, np.abs(best - found)
            w, best = np.where(better[:, None], trial, w), np.where(better, found, best)
            settled |= gain < _SETTLED
            if settled.all():
                break
            # A step that went too far is taken half as far.
            trial = np.where(better[:, None], target(trial, slopes, bends), (w + trial) / 2)
        return w

    whole = slice(folds * count, None)
    w = improve(whole, np.zeros((count, width)), gradient[whole], hessian[whole], True)
    if not folds:
        return (w * unit[whole])[None]
    start = w * unit[whole]
    _, _, gradient, hessian = _sums(rows, start, np.tile(np.arange(count), folds + 1), left_out)
    parts = slice(0, folds * count)
    others = improve(parts, np.tile(start, (folds, 1)) * scale[parts], gradient[parts], hessian[parts], False)
    return np.vstack([others * unit[parts], start]).reshape(folds + 1, count, width)


def spark_model(estimator: LogisticRegression, coefficients: np.ndarray, spark: SparkSession) -> LogisticRegressionModel:
    """A stock model with these coefficients and, last, this intercept, and the estimator's settings.

    Spark fits it to two rows within bounds that leave no other choice.
    """
    width = len(coefficients) - 1
    values = Matrices.dense(1, width, coefficients[:-1])
    intercept = Vectors.dense(coefficients[-1:])
    bounds = {"lowerBoundsOnCoefficients": values, "upperBoundsOnCoefficients": values, "lowerBoundsOnIntercepts": intercept, "upperBoundsOnIntercepts": intercept}
    two = spark.createDataFrame([(float(k), Vectors.dense([float(k)] * width)) for k in (0, 1)], [estimator.getLabelCol(), estimator.getFeaturesCol()])
    model = estimator.copy({estimator.getParam(name): value for name, value in {**bounds, "elasticNetParam": 0.0}.items()}).fit(two)
    for name in bounds:
        model.clear(model.getParam(name))
    model.set(model.elasticNetParam, estimator.getElasticNetParam())
    return model


def fit_one(estimator: LogisticRegression, data: DataFrame) -> LogisticRegressionModel:
    """The estimator's model of ``data``, in a few Newton steps where its own solver may take hundreds."""
    setting = (estimator.getRegParam(), estimator.getElasticNetParam())
    weights = fit_together(data, [setting], 0, estimator.getMaxIter(), estimator.getFeaturesCol(), estimator.getLabelCol())
    return spark_model(estimator, weights[-1, 0], data.sparkSession)


def held_out_scores(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """P(class 1) of each packed row by every setting's model that left out its fold: setting, fold, score, label."""

    def score(batches):
        for x, y, fold in _blocks(batches):
            for k in np.unique(fold):
                own = fold == k
                p = 1 / (1 + np.exp(-np.clip(x[own] @ weights[k].T, -700, 700)))
                for setting, column in enumerate(p.T):
                    same = {name: np.full(len(p), value, np.int32) for name, value in (("setting", setting), ("fold", k))}
                    yield pa.record_batch({**same, "score": np.ascontiguousarray(column), "label": y[own]})

    return rows.mapInArrow(score, "setting int, fold int, score double, label double")
