import os

import numpy as np
from pyspark.sql import functions as F

from loanscope.llm import quality


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.run_quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_weights_minimise_the_loss_over_the_preference_pairs():
    """Plain gradient descent on the same pairs ends at the same weights."""
    rng = np.random.default_rng(5)
    good = rng.random(60) < 0.5
    features = rng.normal(0, 1, (60, quality.FEATURES)) + 0.3 * good[:, None]
    model = quality.fit(features, good)
    x = np.clip((features - model.centre) / model.scale, -8, 8)
    choose = np.random.default_rng(7)
    pairs = quality.PAIRS_PER_DOCUMENT * 60
    one, other = (choose.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    differences, weights = x[one] - x[other], np.zeros(quality.FEATURES)
    for _ in range(200_000):
        slope = quality.RIDGE * weights - differences.T @ (1 / (1 + np.exp(differences @ weights))) / pairs
        weights -= 0.5 * slope
        if np.abs(slope).max() < 1e-9:
            break
    assert np.allclose(model.weights, weights, atol=1e-4)


def test_odd_rows(spark, make_docs):
    docs = make_docs([None, "", "fine words here", "### $$$", "x" * 200_000])
    for rows in ([], [(0, 1), (1, None)], [(2, 1), (3, 0), (3, 0), (99, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        scores = docs.select(quality.score(F.col("text"), quality.train(docs, labels)).alias("s")).collect()
        assert all(0 <= r.s <= 1 for r in scores)
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert 2 in {r.doc_id for r in kept.collect()} and 3 not in {r.doc_id for r in kept.collect()}


def test_every_labelled_document_is_learned_from(spark):
    n, texts = 21_000, ("fine words here", "### $$$")
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, texts[0]).otherwise(texts[1]).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    one, other = (quality.text_features(t) for t in texts)
    assert np.allclose(model.centre, one / 3 + other * 2 / 3, atol=1e-9)
    assert model.worths(one[None])[0] > model.cut > model.worths(other[None])[0]


def test_a_rare_kind_meets_all_others(spark):
    found = spark.range(10_000).select(
        F.col("id").alias("labelled"), (F.col("id") < 3).alias("good"), F.array(F.col("id").cast("double")).alias("features")
    )
    blocks = quality._blocks(found, 3, 9_997).select(F.array_contains("good", True).alias("both"), F.size("good").alias("n")).collect()
    assert all(b.both for b in blocks) and sum(b.n for b in blocks) == 9_997 + 3 * len(blocks)
