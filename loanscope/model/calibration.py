"""Probabilities corrected on loans that the model was not fitted on."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.split import hash_bucket
from loanscope.model import pipeline
from loanscope.schemas import LABEL
from loanscope.session import materialize

FIT_BELOW, TEST_FROM = 55, 70  # of the 100 numbers that divide the loans


def calibrated_probabilities(training_table: DataFrame) -> DataFrame:
    """id, part, label, probability and calibrated_probability of the loans outside the fit.

    The correction is the function that never falls and has the least squared
    error on the calibration rows (isotonic regression); between their
    probabilities it is interpolated.
    """
    number = hash_bucket("id")
    part = F.when(number < FIT_BELOW, "fit").when(number < TEST_FROM, "calibration").otherwise("test")
    frame = pipeline.model_frame(training_table).withColumn("part", part).withColumn("is_train", F.col("part") == "fit")
    frame = materialize(frame)
    model = pipeline.fit_model(frame)
    scored = materialize(pipeline.score(model, frame.where("part != 'fit'"), ["id", "part", LABEL]).drop("prediction"))
    known = scored.where("part = 'calibration'").select("probability", F.col(LABEL).cast("double").alias(LABEL))
    if known.isEmpty():
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    isotonic = IsotonicRegression(featuresCol="probability", labelCol=LABEL, predictionCol="calibrated_probability")
    return isotonic.fit(known).transform(scored)
