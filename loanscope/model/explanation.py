"""How much each model input raises or lowers a loan's foreclosure risk."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.schemas import CATEGORICAL_FEATURES, FEATURE_CASTS, FEATURE_ORDER


def input_effects(model: PipelineModel) -> dict[str, Column]:
    """Per input, what it adds to the log-odds of foreclosure, over rows that `model` transformed.

    A text input adds the coefficient of its level, nothing if the level was
    not seen in training; a number adds its product with its coefficient.
    """
    indexer, classifier = model.stages[0], model.stages[-1]
    levels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    coefficients, effects, place = classifier.coefficients.toArray().tolist(), {}, 0
    for name in FEATURE_ORDER:
        size = len(levels[name]) if name in CATEGORICAL_FEATURES else 1
        own = coefficients[place : place + size]
        place += size
        if name in CATEGORICAL_FEATURES:
            level = F.get(F.array(*map(F.lit, own)).cast("array<double>"), F.col(f"{name}_index").cast("int"))
            effects[name] = F.coalesce(level, F.lit(0.0))
        else:
            effects[name] = F.col(FEATURE_CASTS[name][0]).cast("double") * own[0]
    return effects


def explained_scores(model: PipelineModel, training_rows: DataFrame, rows: DataFrame, keep: list[str]) -> DataFrame:
    """`keep`, probability, feature, contribution and rank: a row per loan and input.

    A contribution is the input's effect less its mean effect over the
    training rows.  Ranks begin with the largest; a loan's inputs are ordered
    within its row, so nothing is shuffled.
    """
    effects = input_effects(model)
    means = model.transform(training_rows).agg(*[F.avg(e).alias(name) for name, e in effects.items()]).first()
    entries = [
        F.struct((F.lit(means[name] or 0.0) - effect).alias("less"), F.lit(name).alias("feature"))
        for name, effect in effects.items()
    ]
    scored = model.transform(rows).select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        F.posexplode(F.array_sort(F.array(*entries))).alias("place", "entry"),
    )
    return scored.select(
        *keep, "probability", "entry.feature", (-F.col("entry.less")).alias("contribution"), (F.col("place") + 1).alias("rank")
    )
