"""The corpus pipeline from documents to packed sequences, and the count of repeated passages."""

from __future__ import annotations

import random

import corpus_pipeline
from gridcast.llm.jobs import repeated_passages
from gridcast.llm.repeats import count_repeated_words, text_key


def test_pipeline_packs_what_its_stages_keep(spark, small):
    docs = corpus_pipeline.table(spark, small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.cut_lineage(stage(spark, docs, small))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, small).toPandas()
    assert set(packed.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    for _, pieces in packed.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == pieces.doc_tokens.iloc[0]
    assert packed.groupby("sequence_id").length.sum().max() <= 1024


def test_words_in_repeated_runs_are_counted(spark):
    """Made up for the test: short words, so the shared passages have far fewer than 400 bytes."""
    rng = random.Random(4)

    def words(n: int) -> list[str]:
        return [f"{rng.randrange(46656):x}"[:3] for _ in range(n)]

    passage = words(60)
    rows = [(1, words(30) + passage + words(40)), (2, words(200) + passage), (3, words(20) + passage[:50] + words(9)), (4, words(300)),
            (5, passage[5:57]), (6, [])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = docs.select("doc_id", text_key()).join(count_repeated_words(docs, 51), "text_key", "left")
    assert {r.doc_id: r.n_repeated_words for r in found.collect()} == {1: 60, 2: 60, 3: None, 4: None, 5: 52, 6: None}


def test_job_returns_each_document_once(spark, small):
    found = repeated_passages(spark, small).toPandas()
    assert len(found) == found.doc_id.nunique() == corpus_pipeline.table(spark, small, "documents").count()
    assert (found.n_repeated_words[found.n_removed == found.n_bytes] >= 0).all() and found.n_repeated_words.max() > 50
