"""Binary classifier evaluation over scored rows: confusion counts, metrics, ROC.

Inputs are "pairs": one row per scored respondent with a group key (for example
a scoring run), a score (P(class 1)), a prediction and a 0/1 label.

The exact ROC curve and AUC need, for every distinct score, how many pairs of
each class score at least as high.  A single running sum per group would put a
whole group into one task, so scores are first grouped (one row per distinct
score) and then dealt into ranges of equal size, wherever the scores lie.  A
running sum over the ranges' totals gives each range its offset, and one inside
each range finishes the job, so no window grows with a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabinlens.workspace import checkpoint_root


def confusion_counts(pairs: DataFrame, group: Sequence[str], prediction: str = "prediction", label: str = "label") -> DataFrame:
    """tp, tn, fp, fn per group with 1 as the positive class; pairs without a prediction are skipped."""
    p, y = F.col(prediction), F.col(label)
    return (
        pairs.where(p.isNotNull() & y.isNotNull())
        .groupBy(*group)
        .agg(
            F.count_if((p == 1.0) & (y == 1.0)).cast("bigint").alias("tp"),
            F.count_if((p == 0.0) & (y == 0.0)).cast("bigint").alias("tn"),
            F.count_if((p == 1.0) & (y == 0.0)).cast("bigint").alias("fp"),
            F.count_if((p == 0.0) & (y == 1.0)).cast("bigint").alias("fn"),
        )
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, and 0.0 where the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion counts; each is 0 when undefined."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        *[c for c in counts.columns if c not in ("tp", "tn", "fp", "fn")],
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall)).alias("f1"),
    )


def confusion_matrix(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Four (actual, predicted, n) rows per group from confusion counts, zero cells included."""
    return counts.select(
        *group,
        F.inline(
            F.array(
                F.struct(F.lit(0.0).alias("actual"), F.lit(0.0).alias("predicted"), F.col("tn").alias("n")),
                F.struct(F.lit(0.0).alias("actual"), F.lit(1.0).alias("predicted"), F.col("fp").alias("n")),
                F.struct(F.lit(1.0).alias("actual"), F.lit(0.0).alias("predicted"), F.col("fn").alias("n")),
                F.struct(F.lit(1.0).alias("actual"), F.lit(1.0).alias("predicted"), F.col("tp").alias("n")),
            )
        ),
    )


def correctness(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Two rows per group: correct true and false, with their count and share."""
    right = F.col("tp") + F.col("tn")
    wrong = F.col("fp") + F.col("fn")
    total = right + wrong
    return counts.select(
        *group,
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("correct"), right.cast("bigint").alias("n"), (right / total).alias("share")),
                F.struct(F.lit(False).alias("correct"), wrong.cast("bigint").alias("n"), (wrong / total).alias("share")),
            )
        ),
    )


def _per_score(pairs: DataFrame, group: list[str], score: str, label: str, sums: Mapping[str, Column]) -> DataFrame:
    """Positives, negatives and ``sums`` of each group's distinct scores, each partition with a range of them."""
    y = F.col(label)
    return (
        pairs.where(F.col(score).isNotNull() & y.isin(0.0, 1.0))
        .groupBy(*group, F.col(score).alias("score"))
        .agg(F.count_if(y == 1.0).alias("pos"), F.count_if(y == 0.0).alias("neg"), *[F.sum(c).alias(name) for name, c in sums.items()])
        .repartitionByRange(*group, "score")
    )


def cumulative_counts(
    pairs: DataFrame,
    group: Sequence[str],
    score: str = "score",
    label: str = "label",
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group and distinct score: pos, neg at that score and tp, fp at or above it, plus P and N.

    ``sums`` are added up per score in the same pass, each under its name.
    """
    group, sums = list(group), sums or {}
    per_score = _per_score(pairs, group, score, label, sums).withColumn("range", F.spark_partition_id())
    # The ranges feed both their offsets and the running sums; a reliable checkpoint fixes
    # which score lies in which and spares a second scan of the inputs.
    checkpoint_root(per_score.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    totals = per_score.groupBy(*group, "range").agg(F.sum("pos").alias("range_pos"), F.sum("neg").alias("range_neg"))
    above = Window.partitionBy(*group).orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        *group,
        "range",
        F.coalesce(F.sum("range_pos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("range_neg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("range_pos").over(whole).alias("P"),
        F.sum("range_neg").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*group, "range").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_score.select(
        *group, "range", "score", "pos", "neg", *sums,
        F.sum("pos").over(inside).alias("cpos"),
        F.sum("neg").over(inside).alias("cneg"),
    )
    return running.join(offsets, [*group, "range"]).select(
        *group,
        "score",
        "pos",
        "neg",
        (F.col("pos_above") + F.col("cpos")).alias("tp"),
        (F.col("neg_above") + F.col("cneg")).alias("fp"),
        "P",
        "N",
        *sums,
    )


def roc_auc(
    pairs: DataFrame,
    group: Sequence[str],
    score: str = "score",
    label: str = "label",
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting half.

    Null for a group that lacks a class.  Totals of ``sums`` per group come along under their names.
    Each range of scores gives a row per group with its pairs in the right order; those with a
    negative from a lower range follow from the ranges' totals.
    """
    group, sums = list(group), sums or {}
    per_score = _per_score(pairs, group, score, label, sums)
    totals = ["pos", "neg", *sums]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by([(name, "ascending") for name in (*group, "score")]).combine_chunks()
        changes = np.zeros(len(rows), dtype=bool)
        changes[0] = True
        for name in group:
            codes = rows[name].dictionary_encode(null_encoding="encode").combine_chunks().indices.to_numpy()
            changes[1:] |= codes[1:] != codes[:-1]
        first = np.flatnonzero(changes)
        pos, neg = (rows[name].to_numpy() for name in ("pos", "neg"))
        below = neg.cumsum() - neg
        below -= np.repeat(below[first], np.diff(first, append=len(rows)))
        found = rows.select([*group, "score"]).take(pa.array(first))
        for name in totals:
            found = found.append_column(name, pa.array(np.add.reduceat(rows[name].to_numpy(), first)))
        yield from found.append_column("wins", pa.array(np.add.reduceat(pos * (below + 0.5 * neg), first))).to_batches()

    schema = T.StructType([*[per_score.schema[name] for name in (*group, "score", *totals)], T.StructField("wins", T.DoubleType())])
    ranges = per_score.select(*group, "score", "pos", "neg", *[F.coalesce(name, F.lit(0)).alias(name) for name in sums]).mapInArrow(add_up, schema)
    lower = Window.partitionBy(*group).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("wins") + F.col("pos").cast("double") * F.coalesce(F.sum("neg").over(lower), F.lit(0))
    found = ranges.withColumn("wins", wins).groupBy(*group).agg(F.sum("wins").alias("w"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals])
    auc = F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("w") / (F.col("pos").cast("double") * F.col("neg")))
    return found.select(*group, auc.alias("auc"), *sums)


def roc_curve(
    pairs: DataFrame, group: Sequence[str], score: str = "score", label: str = "label"
) -> DataFrame:
    """fpr and tpr at every distinct score threshold per group, plus the origin at +Infinity.

    A rate is null when its group has no pair of that class.
    """
    cum = cumulative_counts(pairs, group, score, label)
    def rate(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    points = cum.select(*group, F.col("score").alias("threshold"), rate("fp", "N").alias("fpr"), rate("tp", "P").alias("tpr"))
    origin = (
        cum.groupBy(*group)
        .agg(F.first("P").alias("P"), F.first("N").alias("N"))
        .select(
            *group,
            F.lit(float("inf")).alias("threshold"),
            F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
            F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
        )
    )
    return points.unionByName(origin)
