import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_only_remove_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        assert result.join(docs, docs.columns, "left_anti").count() == 0
        assert 0 < result.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


@pytest.fixture(scope="module")
def odd_tables(spark, scratch):
    """Made-up documents with nulls, copies, a very long text and columns whose names clash."""
    prose = "The river runs past the old mill and the people of the town meet there on warm evenings. "
    story = " ".join(f"On day {i} the miller wrote a line about the weather and the price of grain." for i in range(40))
    texts = [None, "", prose * 3, prose * 3, story, story + " The end.", story.replace(" ", "  "), prose + "x" * 3_000_000]
    texts += ["### $$$ !!! " * 50, story * 300]
    rows = [(i, t, "key", 1) for i, t in enumerate(texts)] + [(None, story, None, None)]
    folder = f"{scratch}/odd-corpus"
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, component_id int")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    for place in (folder, f"{folder}/none"):
        spark.createDataFrame([(2, 1), (4, 1), (8, 0), (None, None)], "doc_id long, quality int").write.parquet(f"{place}/labels.parquet")
        spark.createDataFrame([(1, None), (2, "")], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return folder


def test_odd_documents_pass_every_stage(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        result = stage(spark, docs, odd_tables)
        assert result.columns == docs.columns
        kept[name] = sorted(r.doc_id for r in result.select("doc_id").collect() if r.doc_id is not None)
    # Of the texts that agree but for white space the longest stays, of near copies the first.
    assert kept["exact_dedup"] == [0, 2, 5, 6, 7, 8, 9]
    assert kept["near_duplicates"] == [0, 1, 2, 4, 7, 8]
    assert kept["decontamination"] == list(range(10))
    assert corpus_pipeline.run(spark, odd_tables).count() > 0


def test_no_documents(spark, odd_tables):
    assert corpus_pipeline.run(spark, f"{odd_tables}/none").count() == 0
