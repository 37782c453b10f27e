"""The MLlib pipeline of the foreclosure model.

One multi-column StringIndexer counts all seven categorical inputs in a
single pass; `handleInvalid="keep"` maps levels unseen in training to an
extra index that the one-hot encoder drops, so they encode as all zeros and
each block has one position per training level.  Logistic regression runs
with an intercept, standardised features and no regularisation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from loanscope.model.features import numeric_inputs, with_split
from loanscope.schemas import CATEGORICAL_FEATURES, FEATURE_CASTS, FEATURE_ORDER, LABEL, NUMERIC_FEATURES

LABEL_DOUBLE = "label"
MODEL_INPUTS = CATEGORICAL_FEATURES + [FEATURE_CASTS[c][0] for c in NUMERIC_FEATURES]


def _index_col(c: str) -> str:
    return f"{c}_index"


def _vec_col(c: str) -> str:
    return f"{c}_vec"


def feature_stages(extra_numeric: list[str] | None = None) -> list:
    """Indexer, encoder and assembler in the model's feature order."""
    indexer = StringIndexer(
        inputCols=CATEGORICAL_FEATURES,
        outputCols=[_index_col(c) for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[_index_col(c) for c in CATEGORICAL_FEATURES],
        outputCols=[_vec_col(c) for c in CATEGORICAL_FEATURES],
        dropLast=True,
    )
    inputs = [
        _vec_col(c) if c in CATEGORICAL_FEATURES else FEATURE_CASTS[c][0] for c in FEATURE_ORDER
    ]
    assembler = VectorAssembler(inputCols=inputs + list(extra_numeric or []), outputCol="features")
    return [indexer, encoder, assembler]


def model_frame(training_table: DataFrame, more: list[str] | None = None) -> DataFrame:
    """What the model reads of each training-table row, and the columns named in `more`.

    That is the id, the label (also as a double), the split and the 18 inputs.
    """
    frame = with_split(numeric_inputs(training_table)).withColumn(LABEL_DOUBLE, F.col(LABEL).cast("double"))
    return frame.select("id", LABEL, LABEL_DOUBLE, "is_train", *MODEL_INPUTS, *(more or []))


def logistic_regression(reg_param: float = 0.0) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL_DOUBLE,
        fitIntercept=True,
        standardization=True,
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=100,
        tol=1e-6,
    )


def fit_model(frame: DataFrame, extra_numeric: list[str] | None = None) -> PipelineModel:
    """Fit indexer, encoder, assembler and classifier on the training rows only.

    Training rows, narrowed to the model's inputs, are persisted for the
    fit, which reads them once for the vocabulary and once per optimiser
    pass, and released afterwards.
    """
    keep = MODEL_INPUTS + list(extra_numeric or []) + [LABEL_DOUBLE]
    train = frame.where(F.col("is_train")).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stages = feature_stages(extra_numeric) + [logistic_regression()]
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


def fit_features(frame: DataFrame) -> PipelineModel:
    """Fit the feature stages alone on the training rows."""
    return Pipeline(stages=feature_stages()).fit(frame.where(F.col("is_train")))


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of foreclosure and the 0/1 prediction for each row."""
    scored = model.transform(rows)
    return scored.select(
        *keep,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )
