"""A model of serious delinquency or foreclosure within a year, from the early-warning panel."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ["delinquency_status", "balance", "worst_status_12m", "borrower_credit_score", "ltv", "dti"]
OUTCOME = "bad_within_12m"
ROWS_PER_TASK = 500_000  # the fit keeps at most so many rows in one partition


def with_inputs(panel: DataFrame) -> DataFrame:
    """Adds each input as a number, 0 where it is missing, and whether it is missing."""
    known = {f"{c}_known": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in INPUTS}
    return panel.withColumns(known | {f"{c}_missing": F.col(c).isNull().cast("double") for c in INPUTS})


def fit_early_warning(panel: DataFrame, latest: datetime.date) -> PipelineModel | None:
    """A logistic model of the panel rows whose year had passed a year before `latest`; None without both outcomes."""
    rows = panel.where(F.col("month") <= F.add_months(F.lit(latest), -24))
    rows = with_inputs(rows.where(F.col(OUTCOME).isNotNull())).withColumn("label", F.col(OUTCOME).cast("double"))
    counts = [r["count"] for r in rows.groupBy("label").count().collect()]
    if len(counts) < 2:
        return None
    columns = [f"{c}_{kind}" for c in INPUTS for kind in ("known", "missing")]
    stages = [VectorAssembler(inputCols=columns, outputCol="features"), LogisticRegression(regParam=1e-4)]
    # Stored panels compress so well that one task would read many millions of rows.
    tasks = max(panel.sparkSession.sparkContext.defaultParallelism, -(-sum(counts) // ROWS_PER_TASK))
    return Pipeline(stages=stages).fit(rows.select(*columns, "label").repartition(tasks))


def score_early_warning(panel: DataFrame, latest: datetime.date, model: PipelineModel | None) -> DataFrame:
    """id, month, part, outcome and probability of the month a year before `latest` ('test') and of `latest` ('current')."""
    month = F.col("month")
    part = F.when(month == F.lit(latest), "current").when(month == F.add_months(F.lit(latest), -12), "test")
    rows = panel.withColumn("part", part).where("part is not null")
    if model is None:
        scored = rows.withColumn("p", F.lit(None).cast("double"))
    else:
        scored = model.transform(with_inputs(rows)).withColumn("p", vector_to_array("probability")[1])
    return scored.select("id", "month", "part", OUTCOME, F.col("p").alias("probability"))
