"""The whole pipeline over a small made-up corpus with one case for each stage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def corpus(spark, scratch_dir):
    draw = random.Random(6)
    text = lambda n: " ".join("".join(draw.choice("abcdefghé") for _ in range(draw.randint(2, 8))) for _ in range(n))
    passage, item = text(60), text(30)
    docs = {i: text(120) for i in range(60)}
    docs |= {100 + i: text(90).upper() + " !! $$" for i in range(40)}
    docs |= {200: docs[3] + " end", 201: docs[3], 300: text(50) + " " + passage, 301: passage + " " + text(70)}
    docs |= {400: f"{text(80)} {item} {text(9)}", 500: None, 501: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in docs.items()] + [(5, docs[5], "en", "s2", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 100)) for i in docs if i < 130]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir, docs, passage, item


def test_each_stage_takes_effect(spark, corpus):
    folder, texts, passage, item = corpus
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if name != "packing":
            assert docs.columns == columns
            seen.append([(r.doc_id, r.text) for r in docs.collect()])
    good, single, cut, clean = seen
    assert not any(100 <= i < 200 for i, _ in good) and {i for i in texts if i < 100} <= {i for i, _ in good}
    assert len(single) == len({i for i, _ in single}) and {i for i, _ in good} - {i for i, _ in single} == {200, 201}
    assert all(passage not in (t or "") for _, t in cut) and dict(cut)[7] == texts[7]
    assert item in dict(cut)[400] and item not in dict(clean)[400] and len(clean) == len(single)
    assert {r.doc_id for r in docs.collect()} == {i for i, _ in clean}


def test_run_and_empty_table(spark, corpus, scratch_dir):
    folder = corpus[0]
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert all(len(np.frombuffer(p.ids, "<u4")) == p.length for p in pieces)
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_columns_named_like_results_stay(spark, corpus):
    """Documents with columns that the operators also use, and one very long text."""
    folder = corpus[0]
    names = ["accepted", "quality_score", "kept", "removed_spans", "n_bytes", "hits", "n_words", "items", "row", "content"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    docs = docs.filter("doc_id < 90").withColumn("text", F.when(F.col("doc_id") == 1, F.expr("array_join(transform(sequence(1, 90000), x -> hex(x * 977)), ' ')")).otherwise(F.col("text")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema.names == docs.schema.names
        rows = found.collect()
        assert len(rows) > 30 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
