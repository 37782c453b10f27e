"""Is the foreclosure model fit for use?  Input drift, backtests and tuning.

`input_drift` compares new loans with those the model learned from,
`out_of_time` tests it on later originations than it was trained on, and
`tune` chooses its regularisation by cross-validation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel

from loanscope.functions.split import hash_bucket
from loanscope.model import evaluation, pipeline
from loanscope.model.features import numeric_inputs
from loanscope.schemas import CATEGORICAL_FEATURES, FEATURE_CASTS, FEATURE_ORDER, LABEL
from loanscope.session import materialize

SMALLEST_SHARE = 0.0001
GROUPS = 10
REG_PARAMS = (0.0, 0.001, 0.01, 0.1)
FOLDS = 3


def _input_values(rows: DataFrame, side: str) -> DataFrame:
    """A row (feature, text or number) for each model input, counted in column `side`."""
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            (F.col(c) if c in CATEGORICAL_FEATURES else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if c in CATEGORICAL_FEATURES else F.col(FEATURE_CASTS[c][0])).cast("double").alias("number"),
        )
        for c in FEATURE_ORDER
    ]
    values = numeric_inputs(rows).select(F.inline(F.array(*entries)))
    return values.groupBy("feature", "text", "number").agg(F.count("*").alias(side))


def input_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Population stability index of each model input between two sets of loans without nulls.

    Text inputs are compared value by value, numeric ones by the old rows'
    tenths.  Rows are counted per distinct value first; the windows that find
    the tenths' edges then see each value of an input once.
    """
    counts = _input_values(old, "old").unionByName(_input_values(new, "new"), allowMissingColumns=True)
    counts = counts.groupBy("feature", "text", "number").agg(
        F.coalesce(F.sum("old"), F.lit(0)).alias("old"), F.coalesce(F.sum("new"), F.lit(0)).alias("new")
    )
    of_input = Window.partitionBy("feature")
    upwards = of_input.orderBy("number")
    before = upwards.rowsBetween(Window.unboundedPreceding, -1)
    # A value is an edge if one of the ranks ceil(k * old_rows / 10), k from 1 to 9, is among its rows.
    grouped = (
        counts.withColumn("old_rows", F.sum("old").over(of_input))
        .withColumn("upto", F.sum("old").over(upwards.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("passed", F.expr(f"least({GROUPS - 1}, {GROUPS} * upto div nullif(old_rows, 0))"))
        .withColumn("passed_before", F.expr(f"least({GROUPS - 1}, {GROUPS} * (upto - old) div nullif(old_rows, 0))"))
        .withColumn("edge", (F.col("passed") > F.col("passed_before")).cast("int"))
        .withColumn("group", F.coalesce(F.sum("edge").over(before), F.lit(0)))
        .groupBy("feature", "text", F.when(F.col("text").isNull(), F.col("group")).alias("group"))
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    share = {
        side: F.greatest(F.expr(f"{side} / nullif(sum({side}) over (partition by feature), 0)"), F.lit(SMALLEST_SHARE))
        for side in ("old", "new")
    }
    found = (
        grouped.withColumns({"p": share["old"], "q": share["new"]})
        .groupBy("feature")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"),
        )
    )
    inputs = old.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURE_ORDER))).alias("feature"))
    rows = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_rows", "new_rows")]
    psi = F.when((F.col("old_rows") > 0) & (F.col("new_rows") > 0), F.col("psi")).alias("psi")
    return inputs.join(found, "feature", "left").select("feature", *rows, psi)


def out_of_time(training_table: DataFrame) -> DataFrame:
    """AUC of each origination year's loans under a model of all earlier years.

    Loans that occur in the tested year too are left out of its training
    rows.  The first year has nothing to learn from, and loans without a
    readable year take no part.  The AUC is null unless training and test rows
    hold both classes.
    """
    spark = training_table.sparkSession
    dated = pipeline.model_frame(training_table, ["origination_year"]).where("origination_year != 0")
    years = dated.groupBy("id").agg(F.collect_set("origination_year").alias("years"))
    frame = materialize(dated.join(years, "id", "left").withColumn("years", F.coalesce("years", F.array().cast("array<int>"))))
    found = []
    for (year,) in frame.select("origination_year").distinct().orderBy("origination_year").collect()[1:]:
        test = frame.where(F.col("origination_year") == year)
        train = frame.where((F.col("origination_year") < year) & ~F.array_contains("years", year))
        train = train.withColumn("is_train", F.lit(True))
        learned, tested = evaluation.class_counts(train), evaluation.class_counts(test)
        auc = None
        if all(learned + tested):
            scored = pipeline.score(pipeline.fit_model(train), test, ["id", LABEL])
            auc = evaluation.roc_auc(scored, "probability", counts=tested)
        found.append((year, sum(learned), learned[0], sum(tested), tested[0], auc))
    return spark.createDataFrame(
        found, "test_year int, n_train long, train_positives long, n_test long, test_positives long, auc_score double"
    )


def _held_out_aucs(train: DataFrame, test: DataFrame, reg_params: tuple[float, ...]) -> list[float | None]:
    """The AUC of `test` for each regularisation; None where either side has a single class.

    The inputs are indexed and encoded once for all of them.
    """
    counts = evaluation.class_counts(test)
    if not all(evaluation.class_counts(train) + counts):
        return [None] * len(reg_params)
    encoder = Pipeline(stages=pipeline.feature_stages()).fit(train)
    vectors = encoder.transform(train).select("features", pipeline.LABEL_DOUBLE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = [pipeline.logistic_regression(r).fit(vectors) for r in reg_params]
    finally:
        vectors.unpersist()
    scored = [pipeline.score(PipelineModel([encoder, m]), test, ["id", LABEL]) for m in models]
    return [evaluation.roc_auc(s, "probability", counts=counts) for s in scored]


def tune(training_table: DataFrame, reg_params: tuple[float, ...] = REG_PARAMS) -> DataFrame:
    """Cross-validated AUC of each regularisation, and the held-out AUC of the best.

    A loan's fold is a hash of its id, so all its rows share one.  Of equally
    good candidates the most regularised is chosen.
    """
    fold = F.coalesce(hash_bucket("id", "fold", FOLDS), F.lit(0))
    frame = materialize(pipeline.model_frame(training_table).withColumn("fold", fold))
    train = frame.where("is_train")
    by_fold = [_held_out_aucs(train.where(f"fold != {k}"), train.where(f"fold = {k}"), reg_params) for k in range(FOLDS)]
    means = []
    for aucs in zip(*by_fold):
        known = [a for a in aucs if a is not None]
        means.append(sum(known) / len(known) if known else None)
    _, best = max(((m, r) for m, r in zip(means, reg_params) if m is not None), default=(None, None))
    test_auc = None if best is None else _held_out_aucs(train, frame.where("not is_train"), (best,))[0]
    rows = [(r, m, r == best, test_auc if r == best else None) for r, m in zip(reg_params, means)]
    return training_table.sparkSession.createDataFrame(
        rows, "reg_param double, cv_auc double, chosen boolean, test_auc double"
    )
