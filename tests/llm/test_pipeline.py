"""The corpus pipeline on rows with nulls, copies and benchmark passages."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_table_operators import prose
from tests.llm.test_text_operators import ENGLISH, GERMAN, shuffled


def test_stages_take_effect(spark, tmp_path):
    passage = "one passage of more than ten words that a benchmark asks about"
    texts = [shuffled(ENGLISH if i % 2 else GERMAN, i) + " " + shuffled(ENGLISH if i % 2 else GERMAN, 500 + i) for i in range(60)]
    rows = [(i, t, "en" if i % 2 else "de", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "de", None, None), (101, texts[1] + " " + passage, "en", "s", 1), (102, None, None, None, None), (103, "?!", None, "s", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(60))
    assert {r.shard for r in found} <= set(range(16))


def test_rows_are_dropped_one_by_one_whatever_their_doc_id(spark, tmp_path):
    passage = prose(1, 12)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    leaks = table([(None, "a " + passage), (None, "clean"), (7, passage), (7, "clean too")])
    assert sorted(r.text for r in corpus_pipeline.without_benchmark(spark, leaks, str(tmp_path)).collect()) == ["clean", "clean too"]
    copies = table([(None, prose(2, 50)), (None, prose(2, 50)), (5, prose(3, 50)), (5, prose(3, 50)), (5, prose(4, 50)), (9, prose(5, 50)), (8, prose(5, 50))])
    found = corpus_pipeline.one_of_near_duplicates(spark, copies, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in found} == {(None, prose(2, 50)), (5, prose(3, 50)), (5, prose(4, 50)), (8, prose(5, 50))} and len(found) == 4


def test_stored_documents_are_not_copied_to_tell_rows_apart(spark, tmp_path):
    rows = [(None, prose(2, 50)), (None, prose(2, 50)), (5, prose(3, 50)), (5, prose(4, 50))]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    keyed = corpus_pipeline._keyed(docs)
    assert keyed.inputFiles() == docs.inputFiles() and keyed.select(corpus_pipeline.KEY).distinct().count() == 4
    twice = docs.withColumn("n", F.explode(F.array(F.lit(1), F.lit(2))))
    assert corpus_pipeline._keyed(twice).select(corpus_pipeline.KEY).distinct().count() == 8
    assert len(corpus_pipeline.one_of_near_duplicates(spark, docs, str(tmp_path)).collect()) == 3


def test_stages_on_empty_documents(spark, tmp_path):
    spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
