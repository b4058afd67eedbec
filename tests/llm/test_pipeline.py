"""The whole pipeline over small tables."""

import os

import corpus_pipeline
import pytest


def test_stages_feed_each_other(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    result = corpus_pipeline.run(spark, small_tables)
    rows = result.collect()
    assert 0 < len(rows) < docs.count()
    assert all(r.round_trip and r.n_tokens > 0 for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_stages_take_odd_rows(spark, odd_tables):
    docs = spark.read.parquet(os.path.join(odd_tables, "documents.parquet")).limit(60)
    odd = spark.createDataFrame([(None, None, None, None, None), (5, "", "en", "s", 0), (5, "", "en", "s", 0)], docs.schema)
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs.unionByName(odd), docs.where("false")):
            result = stage(spark, given, odd_tables)
            n = result.count()
            assert n <= given.count(), name
            if name != corpus_pipeline.STAGES[-1][0]:
                assert result.dtypes == docs.dtypes


def test_copies_just_above_the_threshold_go(spark, small_tables):
    """One changed word in 50 leaves 41 of 51 shingles in common, in 48 only
    39 of 49."""
    rows = []
    for doc, n in ((1, 50), (3, 48)):
        words = [f"w{n}x{i}" for i in range(n)]
        rows += [(doc, " ".join(words)), (doc + 1, " ".join(words[:20] + ["changed"] + words[21:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, small_tables)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_stages_keep_columns_of_any_name(spark, small_tables):
    names = ["_judged", "judged", "_copy", "copy", "_spans", "spans", "_hits", "hits", "_cut", "rest", "row", "found", "doc"]
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet")).limit(80).selectExpr(
        "*", *[f"doc_id as {name}" for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.dtypes == docs.dtypes, name
        assert kept.where(" or ".join(f"{name} <> doc_id" for name in names)).count() == 0
        assert kept.count() > 0


def test_stopped_run_goes_on(spark, small_tables, scratch, monkeypatch):
    """The third stage fails after it wrote a part; the next run repeats
    neither of the first two."""
    done = []

    def step(name, fails=False):
        def stage(spark, docs, sf_dir):
            done.append(name)
            return docs.selectExpr("*", f"{'raise_error(doc_id)' if fails else 'doc_id'} as {name}")

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("a"), step("b"), step("c", fails=True)])
    with pytest.raises(Exception):
        corpus_pipeline.run(spark, small_tables, scratch)
    os.makedirs(f"{scratch}/c-0", exist_ok=True)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("a"), step("b"), step("c")])
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    for _ in range(2):
        result = corpus_pipeline.run(spark, small_tables, scratch)
        assert result.columns == [*docs.columns, "a", "b", "c"] and result.count() == docs.count()
    assert done == ["a", "b", "c", "c"]
