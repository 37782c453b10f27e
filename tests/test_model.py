"""Model pieces checked against brute-force versions on rows built here."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanscope.model import evaluation, features, pipeline


def scored(spark, pos, neg, col="s"):
    rows = [(i, float(s), 1) for i, s in enumerate(pos)] + [(100 + i, float(s), 0) for i, s in enumerate(neg)]
    return spark.createDataFrame(rows, f"id bigint, {col} double, foreclosure_status int")


def brute_auc(pos, neg):
    pairs = [(p > n) + 0.5 * (p == n) for p in pos for n in neg]
    return sum(pairs) / len(pairs)


def test_auc_with_ties_matches_pair_count(spark):
    pos, neg = [0.9, 0.4, 0.3], [0.6, 0.3, 0.2, 0.1, 0.1]
    assert abs(evaluation.roc_auc(scored(spark, pos, neg), "s") - 0.833333333) < 1e-6
    assert abs(evaluation.roc_auc(scored(spark, pos, neg), "s") - brute_auc(pos, neg)) < 1e-12
    hard_pos, hard_neg = [1, 0, 0], [1, 0, 0, 0, 0]
    assert abs(evaluation.roc_auc(scored(spark, hard_pos, hard_neg), "s") - 0.566666667) < 1e-6


def test_auc_random_scores_match_brute_force(spark):
    rng = np.random.default_rng(7)
    pos = list(np.round(rng.random(60), 2))
    neg = list(np.round(rng.random(90), 2))
    assert abs(evaluation.roc_auc(scored(spark, pos, neg), "s") - brute_auc(pos, neg)) < 1e-12


def test_auc_edge_cases(spark):
    assert evaluation.roc_auc(scored(spark, [0.0, 0.0], [0.0, 0.0, 0.0]), "s") == 0.5
    assert evaluation.roc_auc(scored(spark, [], [0.2, 0.4]), "s") is None
    assert evaluation.roc_auc(scored(spark, [0.2, 0.4], []), "s") is None


def test_index_ties_and_unseen_levels(spark):
    train = spark.createDataFrame([(v,) for v in "c c b b a z".split()], "v string")
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=["v"], outputCols=["i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["i"], outputCols=["o"], dropLast=True),
        ]
    ).fit(train)
    assert model.stages[0].labelsArray[0] == ["b", "c", "a", "z"]
    test = spark.createDataFrame([("new",), ("a",)], "v string")
    out = {r.v: (r.i, r.o) for r in model.transform(test).select("v", "i", vector_to_array("o").alias("o")).collect()}
    assert out["new"] == (4.0, [0.0, 0.0, 0.0, 0.0])
    assert out["a"] == (2.0, [0.0, 0.0, 1.0, 0.0])


def test_vocabulary_ranks_by_frequency_then_value(spark):
    rows = [("c",), ("c",), ("b",), ("b",), ("a",), ("z",)]
    df = spark.createDataFrame(rows, "channel string")
    for c in ["seller", "first_time_homebuyer", "loan_purpose", "property_type", "occupancy_status", "property_state"]:
        df = df.withColumn(c, F.lit("x"))
    vocab = {r.value: r.level_index for r in features.category_vocabulary(df).where("column_name = 'channel'").collect()}
    assert vocab == {"b": 0, "c": 1, "a": 2, "z": 3}


def _numpy_logistic(x, y, iters=50):
    """Unregularised logistic regression by Newton's method, as an independent check."""
    xb = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        g = xb.T @ (y - p)
        h = xb.T @ (xb * (p * (1 - p))[:, None])
        w += np.linalg.solve(h, g)
    return lambda z: 1 / (1 + np.exp(-np.hstack([np.ones((z.shape[0], 1)), z]) @ w))


def test_logistic_fit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n = 400
    x1, x2 = rng.normal(size=n), rng.normal(size=n) * 3 + 10
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.8 * x1 - 0.3 * (x2 - 10) - 1)))).astype(float)
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame(
        [(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, label double"
    )
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)
    model = pipeline.logistic_regression().fit(vec)
    got = np.array([r[0] for r in model.transform(vec).select(vector_to_array("probability")[1]).collect()])
    ref = _numpy_logistic(np.column_stack([x1, x2]), y)(np.column_stack([x1, x2]))
    assert np.max(np.abs(got - ref)) < 1e-4
    assert abs(got.mean() - y.mean()) < 1e-4


def test_calibration_deciles_follow_positions(spark):
    rng = np.random.default_rng(11)
    rows = [(int(i), float(p), int(rng.random() < p)) for i, p in enumerate(np.round(rng.random(997), 3))]
    df = spark.createDataFrame(rows, "id bigint, probability double, foreclosure_status int")
    out = {r.decile: r for r in evaluation.calibration_by_decile(df, parts=5).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0], r[2]))
    n = len(ordered)
    for d in range(1, 11):
        members = [r for k, r in enumerate(ordered) if (10 * k) // n + 1 == d]
        assert out[d].rows == len(members)
        assert abs(out[d].mean_probability - np.mean([m[1] for m in members])) < 1e-12


def test_chi_square_matches_direct_formula(spark):
    rows = [("A", 1)] * 10 + [("A", 0)] * 30 + [("B", 1)] * 5 + [("B", 0)] * 55 + [("C", 0)] * 7
    df = spark.createDataFrame(rows, "channel string, foreclosure_status int")
    r = evaluation.chi_square_tests(df, ["channel"]).first()
    obs = np.array([[30, 10], [55, 5], [7, 0]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert abs(r.statistic - ((obs - exp) ** 2 / exp).sum()) < 1e-9
    assert r.degrees_of_freedom == 2
    assert abs(r.p_value - np.exp(-r.statistic / 2)) < 1e-12
    one = spark.createDataFrame([("A", 0), ("B", 0)], "channel string, foreclosure_status int")
    r1 = evaluation.chi_square_tests(one, ["channel"]).first()
    assert (r1.statistic, r1.degrees_of_freedom, r1.p_value) == (0.0, 0, 1.0)


def test_training_and_scoring_on_real_tables(spark, sf001):
    from loanscope.plans import modeling

    metrics = modeling.run_train_evaluate_auc(spark, sf001).first()
    table = modeling.training_table(spark, sf001)
    split = features.with_split(table)
    assert metrics.n_train == split.where("is_train").count()
    assert metrics.n_test == split.where("not is_train").count()
    assert metrics.auc_score > 0.6
    preds = modeling.run_predict_foreclosure(spark, sf001)
    assert preds.count() == metrics.n_test
    assert preds.where("(probability > 0.5) <> (prediction = 1.0)").count() == 0
