"""A document quality score learned from pairwise preferences.

A Bradley-Terry model gives every document a worth, linear in features of its
text: the odds that one document is preferred to another are the exponential
of the difference of their worths.  Labelled good documents are each paired
with labelled bad ones, and the weights minimise the logistic loss on the
differences of their features.  Documents are rejected below a cut midway
between the lowest quantile of the good training documents' worths and the
highest of the bad ones'; the score is a logistic curve of the worth that
crosses `REJECT_BELOW` at the cut.

Scores depend on the text alone.  Null texts count as empty and are scored
like any other.  Labels without a document, or null ones, are not learned
from; a document labelled twice counts twice.  With labels of one kind only,
every document scores 1.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.session import materialize

REJECT_BELOW = 0.3
BLOCK_ROWS = 4096  # about so many labelled documents are paired with one another
RARE_ROWS = 32  # of either kind, about so many at least are in each block
PAIRS_PER_DOCUMENT = 8
CUT_QUANTILE = 0.001
RIDGE = 1e-3

#: Groups of bytes whose shares of a text are features.
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".",
    b",",
    b"!?",
    b"|",
    b"#$%&*@^~+=",
    b"<>[]{}()\\/_",
    b"\"'`:;-",
    bytes(range(0x80, 0x100)),
)
_IN_GROUP = np.zeros((256, len(BYTE_GROUPS)))
for _i, _group in enumerate(BYTE_GROUPS):
    _IN_GROUP[list(_group), _i] = 1
FEATURES = 2 * len(BYTE_GROUPS) + 7


def text_features(text: str | None) -> np.ndarray:
    """Shares of characters, and how long, varied and repetitive words and lines are."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ _IN_GROUP / max(1, len(data))
    words = (text or "").split()
    lines = (text or "").split("\n")
    n = max(1, len(words))
    distinct = len(set(words))
    return np.concatenate(
        [
            shares,
            np.log(shares + 1e-3),
            [
                np.log1p(len(words)),
                len(data) / n,
                distinct / n,
                np.log1p(distinct) / np.log1p(n),
                sum(map(eq, words, words[1:])) / n,
                len(set(lines)) / len(lines),
                np.log1p(n / len(lines)),
            ],
        ]
    )


class QualityModel:
    """Weights of the features and the worth at which documents are rejected."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray, cut: float):
        self.centre, self.scale, self.weights, self.cut = centre, scale, weights, cut

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8)

    def worths(self, features: np.ndarray) -> np.ndarray:
        return self.standardised(features) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.worths(features) - self.cut + np.log(REJECT_BELOW / (1 - REJECT_BELOW))
        return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _pair_sums(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Gradient and curvature of the loss, summed over pairs of a good and a bad document, and the number of pairs."""
    rng = np.random.default_rng(7)
    pairs = PAIRS_PER_DOCUMENT * len(x)
    differences = x[rng.choice(np.flatnonzero(good), pairs)] - x[rng.choice(np.flatnonzero(~good), pairs)]
    lost = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
    return differences.T @ lost, (differences * (lost * (1 - lost))[:, None]).T @ differences, pairs


def _newton(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """The weights that minimise the mean loss over the pairs that `sums` goes through."""
    weights = np.zeros(FEATURES)
    for _ in range(30):
        slope, bend, pairs = sums(weights)
        step = np.linalg.solve(bend / pairs + RIDGE * np.eye(FEATURES), RIDGE * weights - slope / pairs)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _one_kind() -> QualityModel:
    return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), -np.inf)


def fit(features: np.ndarray, good: np.ndarray, quantile: float = CUT_QUANTILE) -> QualityModel:
    """Learn the worths of documents held in memory; `train` does the same for any number."""
    if not good.any() or good.all():
        return _one_kind()
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-6, np.zeros(FEATURES), 0.0)
    x = model.standardised(features)
    model.weights = _newton(lambda weights: _pair_sums(x, good, weights))
    worths = x @ model.weights
    model.cut = float((np.quantile(worths[good], quantile) + np.quantile(worths[~good], 1 - quantile)) / 2)
    return model


def _described(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """labelled, quality and features of every labelled document; texts stay where they are."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, features array<double>")
    marks = labels.select(F.col("doc_id").alias("labelled"), (F.col("quality").cast("int") == 1).alias("good")).dropna()
    return found.join(marks, F.col("doc_id") == F.col("labelled")).select("labelled", "good", "features")


def _blocks(found: DataFrame, good: int, bad: int) -> DataFrame:
    """Documents in blocks of about `BLOCK_ROWS`, one row each, within which pairs are made.

    A document is in the block of its id's hash.  Where one kind is rare, its
    documents are in several blocks, so that all others meet some of them.
    """
    blocks = -(-(good + bad) // BLOCK_ROWS)
    copies = F.when(F.col("good"), min(blocks, -(-RARE_ROWS * blocks // good))).otherwise(min(blocks, -(-RARE_ROWS * blocks // bad)))
    place = F.explode(F.sequence(F.lit(0), copies - 1))
    return (
        found.select("good", "features", F.pmod(F.xxhash64("labelled"), F.lit(blocks)).alias("first"), place.alias("place"))
        .groupBy(((F.col("first") + F.col("place")) % blocks).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("good", "features"))).alias("documents"))
        .select("documents.good", "documents.features")
    )


def _summed(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what `sums` gives for the features and marks of each row's documents."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for good, features in zip(batch.column(0), batch.column(1), strict=True):
                x = features.values.flatten().to_numpy().reshape(-1, FEATURES)
                part = sums(x, good.values.to_numpy(zero_copy_only=False))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r.sums for r in rows.mapInArrow(of_task, "sums array<double>").collect()], axis=0)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every labelled document.

    Features are stored once, in blocks.  Each of Newton's steps goes through
    the pairs of all blocks and brings only their sums together.
    """
    found = materialize(_described(docs, labels))
    mean = [F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(FEATURES)]
    spread = [F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(FEATURES)]
    seen = found.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), *mean, *spread).first()
    if not seen.good or not seen.bad:
        return _one_kind()
    moments = np.array(seen[2:])
    model = QualityModel(moments[:FEATURES], moments[FEATURES:] + 1e-6, np.zeros(FEATURES), 0.0)
    blocks = materialize(_blocks(found, seen.good, seen.bad))

    def all_pairs(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        def of_block(features: np.ndarray, good: np.ndarray) -> np.ndarray:
            slope, bend, pairs = _pair_sums(model.standardised(features), good, weights)
            return np.concatenate([slope, bend.ravel(), [pairs]])

        total = _summed(blocks, of_block)
        return total[:FEATURES], total[FEATURES:-1].reshape(FEATURES, FEATURES), int(total[-1])

    model.weights = _newton(all_pairs)

    @F.pandas_udf("double")
    def worth(features: pd.Series) -> pd.Series:
        return pd.Series(model.worths(np.stack(features)))

    # A rank is off by a hundred-thousandth of the documents at most.
    low, high = (F.percentile_approx(F.when(kind, F.col("worth")), at, 100_000) for kind, at in ((F.col("good"), CUT_QUANTILE), (~F.col("good"), 1 - CUT_QUANTILE)))
    model.cut = found.select("good", worth("features").alias("worth")).agg((low + high) / 2).first()[0]
    return model


def score(text: Column, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([text_features(t) for t in texts]).reshape(-1, FEATURES)
            yield pd.Series(model.scores(features))

    return scored(text)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, unchanged, that score at least `REJECT_BELOW`."""
    return docs.where(score(F.col("text"), train(docs, labels)) >= REJECT_BELOW)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_BELOW).cast("int")
    )
