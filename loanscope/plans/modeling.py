"""Labelling, training, scoring and evaluation jobs over consolidated tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loanscope.model import calibration, evaluation, features, pipeline, validation
from loanscope.operators import deliveries, labels
from loanscope.schemas import DATE_PART_COLUMNS, LABEL
from loanscope.session import materialize
from loanscope.sources.tables import load_tables

METRICS_SCHEMA = StructType(
    [
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("test_positives", LongType()),
        StructField("auc_hard", DoubleType()),
        StructField("auc_score", DoubleType()),
    ]
)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return labels.annotate_training_table(t.acquisition, t.performance)


def run_annotate_with_event_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return labels.annotate_with_event_fanout(t.acquisition, t.performance)


def run_loan_foreclosure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.loan_labels(load_tables(spark, data_dir).performance)


def run_acquisition_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    acq = load_tables(spark, data_dir).acquisition
    return labels.add_date_parts(acq).select("id", *DATE_PART_COLUMNS)


def run_model_feature_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.model_feature_casts(load_tables(spark, data_dir).acquisition)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_split(training_table(spark, data_dir)).where(F.col("is_train")).drop("is_train")


def run_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_vocabulary(_training_rows(spark, data_dir))


def run_detect_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.detect_categorical_features(_training_rows(spark, data_dir))


def run_feature_standardization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_standardization_stats(_training_rows(spark, data_dir))


def run_chi_square_category_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.chi_square_tests(training_table(spark, data_dir))


def fitted(spark: SparkSession, table: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """The model frame, computed once, and the model fitted on its training rows.

    The frame is materialised because the fit, the split sizes and the
    scoring all read it; recomputing it would rescan the whole history.
    """
    frame = materialize(pipeline.model_frame(table))
    return frame, pipeline.fit_model(frame)


def predict(frame: DataFrame, model: PipelineModel) -> DataFrame:
    """Held-out rows scored: id, label, probability of class 1, prediction."""
    test = frame.where(~F.col("is_train"))
    return pipeline.score(model, test, ["id", LABEL])


def run_predict_foreclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, model = fitted(spark, training_table(spark, data_dir))
    return predict(frame, model)


def evaluate(spark: SparkSession, frame: DataFrame, model: PipelineModel) -> DataFrame:
    """One metrics row: split sizes, test positives, 0/1 AUC and score AUC."""
    sizes = frame.agg(
        F.count_if(F.col("is_train")).alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.count_if(~F.col("is_train") & (F.col(LABEL) == 1)).alias("pos"),
    ).first()
    n_test, pos = int(sizes["n_test"]), int(sizes["pos"])
    counts = (pos, n_test - pos)
    # Scored once, read by both evaluations.
    scored = predict(frame, model).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        auc_hard = evaluation.roc_auc(scored, "prediction", counts=counts)
        auc_score = evaluation.roc_auc(scored, "probability", counts=counts)
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(int(sizes["n_train"]), n_test, pos, auc_hard, auc_score)], METRICS_SCHEMA
    )


def run_train_evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, model = fitted(spark, training_table(spark, data_dir))
    return evaluate(spark, frame, model)


def run_date_parts_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out score AUC with and without the four date parts as inputs."""
    frame = materialize(
        pipeline.model_frame(training_table(spark, data_dir), DATE_PART_COLUMNS).withColumns(
            {c: F.col(c).cast("double") for c in DATE_PART_COLUMNS}
        )
    )
    base = pipeline.fit_model(frame)
    dated = pipeline.fit_model(frame, extra_numeric=DATE_PART_COLUMNS)
    test = frame.where(~F.col("is_train"))
    n_test = test.count()
    auc_base = evaluation.roc_auc(pipeline.score(base, test, ["id", LABEL]), "probability")
    auc_dates = evaluation.roc_auc(pipeline.score(dated, test, ["id", LABEL]), "probability")
    schema = StructType(
        [
            StructField("n_test", LongType()),
            StructField("auc_base", DoubleType()),
            StructField("auc_with_dates", DoubleType()),
        ]
    )
    return spark.createDataFrame([(n_test, auc_base, auc_dates)], schema)


def run_model_calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, model = fitted(spark, training_table(spark, data_dir))
    return evaluation.calibration_by_decile(predict(frame, model))


def run_one_hot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training-table row as the model's dense feature array."""
    frame = materialize(pipeline.model_frame(training_table(spark, data_dir)))
    model = pipeline.fit_features(frame)
    return model.transform(frame).select(
        "id", "is_train", vector_to_array("features").alias("features")
    )


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Fitted coefficients by vector position with their input names, plus the intercept."""
    lr = model.stages[-1]
    names = _position_names(model)
    coefs = lr.coefficients.toArray().tolist()
    rows = [("intercept", -1, float(lr.intercept))]
    rows += [(names[i] if i < len(names) else f"f{i}", i, float(v)) for i, v in enumerate(coefs)]
    schema = StructType(
        [
            StructField("term", StringType()),
            StructField("position", IntegerType()),
            StructField("coefficient", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _position_names(model: PipelineModel) -> list[str]:
    """Per-position names: '<column>=<level>' for one-hot positions, else the column."""
    indexer = model.stages[0]
    levels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    assembler = model.stages[2]
    names: list[str] = []
    for col in assembler.getInputCols():
        source = col[: -len("_vec")] if col.endswith("_vec") else None
        if source in levels:
            names.extend(f"{source}={lv}" for lv in levels[source])
        else:
            names.append(col)
    return names


def run_fit_foreclosure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = fitted(spark, training_table(spark, data_dir))
    return coefficients(spark, model)


def run_new_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far delivered loans differ from the training table, per model input."""
    delivered = deliveries.assemble_raw_deliveries(load_tables(spark, data_dir).delivery_lines)
    return validation.input_drift(training_table(spark, data_dir), labels.fill_missing(delivered))


def run_out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.out_of_time(training_table(spark, data_dir))


def run_tune_foreclosure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.tune(training_table(spark, data_dir))


def run_calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.calibrated_probabilities(training_table(spark, data_dir))
