"""Language, quality and toxicity: held-out accuracy on made-up texts, exact parts, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.llm.language import fit_languages, identify_language
from attrition.llm.ngrams import labelled_sample, sample_by
from attrition.llm.quality import fit_quality, score_quality, site_shares
from attrition.llm.recurrent import GatedNetwork, word_inputs
from attrition.llm.toxicity import fit_toxicity, score_toxicity, text_windows, window_starts

ODD = [(None, 5, None), ("", 6, None), ("123 !", 7, "x"), ("long " * 30000, 8, "x"), ("long " * 30000, 8, "x")]


def invented_texts(count, seed):
    """Made-up words of two letter sets, some shouted, some with an invented insult."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        letters, name = draw.choice([("abcdef", "one"), ("defghi", "two")])
        words = ["".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(draw.randint(10, 90))]
        toxic, good = int(draw.random() < 0.4), int(draw.random() < 0.6)
        if toxic:
            for _ in range(1 + len(words) // 20):
                words.insert(draw.randrange(len(words)), draw.choice(["zzgrump", "zzfool"]))
        text = " ".join(words)
        rows.append((text if good else text.upper() + "!!", i, name, good, toxic))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    schema = "text string, id int, lang string, quality int, toxic int"
    return tuple(spark.createDataFrame(invented_texts(n, n), schema).repartition(3).cache() for n in (600, 150))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "text string, id int, row string").withColumn("score", F.lit(1))


def test_language(tables, odd):
    model = fit_languages(tables[0])
    found = identify_language(tables[1], model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found > 0.97
    rows = identify_language(odd, model).orderBy("id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in rows) and rows[3][:] == rows[4][:]
    assert identify_language(odd.limit(0), model).count() == 0
    assert fit_languages(tables[0].limit(0)) is None
    assert {r.lang_pred for r in identify_language(odd, None).collect()} == {"und"}


def test_quality(tables, odd):
    model = fit_quality(tables[0])
    scored = score_quality(tables[1].withColumn("site", F.col("id") % 3), model, host="site", path="lang")
    assert scored.agg(F.avg((F.col("accepted") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
    assert score_quality(odd, model, host="row", path="id").count() == len(ODD)
    assert score_quality(odd.limit(0), model, host="row", path="id").count() == 0
    assert fit_quality(tables[0].limit(0)) is None
    assert {r.accepted for r in score_quality(odd, None, host="row", path="id").collect()} <= {True, False}


def test_sparse_sites_shrink_toward_their_host(spark):
    """A path with one bad document stays near its good host; a large bad host does not."""
    rows = [("good", "a", 1.0)] * 200 + [("good", "b", 0.0)] + [("bad", "a", 0.0)] * 200
    odds = {(r.host, r.path): r.site_odds for r in site_shares(spark.createDataFrame(rows, "host string, path string, chance double")).collect()}
    assert odds["good", "a"] > odds["good", "b"] > 0 > odds["bad", "a"]


def test_toxicity(tables, odd):
    model = fit_toxicity(tables[0])
    right = (F.col("predicted") == F.col("toxic")).cast("int")
    assert score_toxicity(tables[1], model).agg(F.avg(right)).first()[0] > 0.9
    rows = score_toxicity(odd, model).orderBy("id").collect()
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].score == rows[1].score
    assert score_toxicity(odd.limit(0), model).count() == 0
    assert fit_toxicity(tables[0].limit(0)) is None
    assert {r.score for r in score_toxicity(odd, None).collect()} == {0.0}


def test_toxicity_without_spaces(spark):
    """Made-up passages of random Chinese characters; toxic ones hold an invented two-character insult, never at the start."""
    draw = random.Random(6)
    rows = []
    for i in range(750):
        passage, toxic = [chr(draw.randrange(0x4E00, 0x4E60)) for _ in range(draw.randint(30, 120))], i % 2
        if toxic:
            passage.insert(draw.randrange(10, len(passage)), "\u8822\u8d27")
        rows.append(("".join(passage), toxic))
    schema = "text string, toxic int"
    scored = score_toxicity(spark.createDataFrame(rows[600:], schema), fit_toxicity(spark.createDataFrame(rows[:600], schema)))
    assert scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_long_words_are_read_whole():
    for word in ("a" * 24, "".join(map(chr, range(97, 123))) * 3, "x" + "\u4e2d\u6587\u5b57" * 30, "\U00020000" * 25 + "yz"):
        data = word.encode()
        parts = [bytes(p).rstrip(b"\0") for p in word_inputs(data)[1]]
        assert {data[i : i + 3] for i in range(len(data) - 2)} <= {p[i : i + 3] for p in parts for i in range(len(p) - 2)}
        assert all(c in b"\n".join(parts).decode(errors="ignore") for c in word)


def test_windows_cover_every_word():
    for count in (0, 1, 16, 31, 32, 33, 100):
        hashes, _, windows, valid, owner = text_windows([b"x", " ".join(map(str, range(count))).encode()])
        assert len(owner) == 1 + len(window_starts(count))
        assert len(set(windows[:, owner == 1][valid[:, owner == 1]])) == count


def test_gradients_equal_finite_differences():
    network, draw = GatedNetwork(), np.random.default_rng(0)
    network.p = {name: value.astype(np.float64) for name, value in network.p.items()}
    valid = np.ones((5, 4), dtype=bool)
    valid[3:, 0] = False
    batch = draw.integers(0, 50, (5, 4)), draw.integers(0, 9, (5, 4, 11)), valid, np.array([0, 1, 1, 0.0])
    _, grads = network.gradients(*batch)
    for name, grad in grads.items():
        at, step = np.unravel_index(np.abs(grad).argmax(), grad.shape), 1e-5
        value = network.p[name][at]
        losses = []
        for moved in (value + step, value - step):
            network.p[name][at] = moved
            losses.append(network.gradients(*batch)[0])
        network.p[name][at] = value
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx(grad[at], rel=1e-5)


def test_sample_is_as_large_where_copies_outnumber_texts(spark):
    """Made-up texts: one class has 1,000 distinct texts and 300,000 copies of another, one has few texts."""
    rows = spark.range(301000).selectExpr("'x' as lang", "if(id < 1000, string(id), 'copy') as text")
    few = spark.range(90000).selectExpr("'y' as lang", "string(id % 20) as text")
    found = [r.lang for r in sample_by(rows.union(few), "lang", "text", 300).collect()]
    assert 200 < found.count("x") < 400 and found.count("y") == 20


def test_labelled_sample_is_bounded_and_skips_odd_labels(spark):
    documents = spark.range(4000).selectExpr("id as doc_id", "string(id) as text")
    # A third of the labels belongs to one document.
    labels = spark.range(6000).selectExpr("if(id < 2000, 7, id - 2000) as doc_id", "int(if(id < 2000, 1, id % 2)) as good")
    odd = spark.createDataFrame([(None, 1), (5, None), (6, 3)], "doc_id long, good int")
    found = labelled_sample(documents, labels.union(odd), "good", 300).collect()
    counts = [sum(r.good == label for r in found) for label in (0, 1)]
    assert len({(r.doc_id, r.good) for r in found}) == len(found)
    assert 200 < counts[0] < 400 and 80 < counts[1] < 400
    assert labelled_sample(documents, labels.limit(0), "good", 300).isEmpty()
