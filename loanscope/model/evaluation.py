"""Held-out evaluation: ROC AUC, calibration and chi-square independence tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from loanscope.schemas import CATEGORICAL_FEATURES, LABEL


def class_counts(scored: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(positives, negatives) of a scored frame, in one aggregation."""
    row = scored.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    ).first()
    return int(row["pos"]), int(row["neg"])


def roc_auc(scored: DataFrame, score_col: str, label: str = LABEL, counts: tuple[int, int] | None = None):
    """Exact area under the ROC curve, tied scores counting one half.

    MLlib's evaluator with `numBins=0` sorts distinct scores in a distributed
    way and integrates the exact curve.  It returns 0 or 1 when only one
    class is present, so that case gives None here.
    """
    pos, neg = counts if counts is not None else class_counts(scored, label)
    if pos == 0 or neg == 0:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col,
        labelCol="_auc_label",
        metricName="areaUnderROC",
        numBins=0,
    )
    frame = scored.select(
        F.col(score_col).cast("double").alias(score_col),
        F.col(label).cast("double").alias("_auc_label"),
    )
    return float(evaluator.evaluate(frame))


def calibration_by_decile(scored: DataFrame, label: str = LABEL, parts: int | None = None) -> DataFrame:
    """Mean predicted probability and observed rate per probability decile.

    Rows are ordered by (probability, id, label).  Global positions come from
    a range-partitioned sort: each partition's rows are numbered locally, and
    per-partition counts (one row per partition) give the offsets, so no
    window runs over the whole table.  When the cluster names a checkpoint
    folder the sorted frame is checkpointed there, so both passes read the
    same materialised partitions; otherwise both passes recompute the same
    deterministic range partitioning.
    """
    keys = ["probability", "id", label]
    spark = scored.sparkSession
    n_parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        scored.select(*keys)
        .repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        ordered = ordered.checkpoint()
    per_part = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: a bounded table, safe to window and broadcast.
    offsets = per_part.select(
        "_pid",
        (F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    ).fillna(0, subset=["_off"])
    pos = (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn("_r", F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) + 1)
        .withColumn("decile", (F.floor(10 * (F.col("_r") - 1) / F.col("_n")) + 1).cast("int"))
    )
    return pos.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.mean("probability").alias("mean_probability"),
        F.mean(F.col(label).cast("double")).alias("observed_rate"),
    )


def _chi2_sf(x: float, k: int) -> float:
    """Upper tail of the chi-square distribution with k degrees at x.

    The regularised upper incomplete gamma Q(k/2, x/2), by its series below
    a + 1 and by its continued fraction above.
    """
    if k <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    a, z = k / 2.0, x / 2.0
    gln = math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        while abs(term) >= abs(total) * 1e-15:
            ap += 1
            term *= z / ap
            total += term
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    tiny = 1e-300
    b = z + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    # Near x = k the fraction needs some multiple of sqrt(k) steps.
    for i in range(1, 10_000 + 100 * math.isqrt(k)):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    else:
        raise ArithmeticError(f"no chi-square tail for {x} with {k} degrees of freedom")
    return math.exp(-z + a * math.log(z) - gln) * h


@pandas_udf(DoubleType())
def chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [1.0 if d == 0 else _chi2_sf(float(s), int(d)) for s, d in zip(stat, dof)], dtype=np.float64
    )


def chi_square_tests(table: DataFrame, columns: list[str] = CATEGORICAL_FEATURES, label: str = LABEL) -> DataFrame:
    """Pearson's chi-square test of each categorical column against the label.

    Cells are counted with one map-side combined aggregate over all columns;
    the statistic is then a sum over cells, and only the final p-value of
    each column goes through a vectorised Python function.
    """
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    )
    cells = (
        table.select(F.col(label).alias("y"), F.inline(entries))
        .groupBy("column_name", "value", "y")
        .agg(F.count(F.lit(1)).cast("double").alias("o"))
    )
    by_value = Window.partitionBy("column_name", "value")
    by_label = Window.partitionBy("column_name", "y")
    by_col = Window.partitionBy("column_name")
    cells = cells.select(
        "column_name",
        "value",
        "y",
        "o",
        F.sum("o").over(by_value).alias("rv"),
        F.sum("o").over(by_label).alias("cy"),
        F.sum("o").over(by_col).alias("n"),
    )
    # Absent cells have observed 0 and contribute their expected count; the
    # statistic is sum(o^2 / e) - n over present cells, which includes them.
    stats = cells.groupBy("column_name").agg(
        (F.sum(F.col("o") * F.col("o") / (F.col("rv") * F.col("cy") / F.col("n"))) - F.first("n")).alias("s"),
        F.count_distinct("value").alias("values"),
        F.count_distinct("y").alias("labels"),
    )
    dof = ((F.col("values") - 1) * (F.col("labels") - 1)).cast("int")
    out = stats.select(
        "column_name",
        F.when(dof == 0, F.lit(0.0)).otherwise(F.greatest(F.col("s"), F.lit(0.0))).alias("statistic"),
        dof.alias("degrees_of_freedom"),
    )
    return out.withColumn("p_value", chi2_upper_tail("statistic", "degrees_of_freedom"))
