"""Benchmark passages against a brute-force search of every window."""

import random
import re

import pytest

from attrition.llm.decontamination import find_benchmark_passages, without_hits

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        size = min(window, len(other))
        for i in range(len(other) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == other[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("block_words", [2_000_000, 20])
def test_equals_brute_force(spark, block_words):
    """Made-up texts over few words, so that windows repeat and overlap."""
    draw = random.Random(9)
    text = lambda n: " ".join(draw.choice(["a", "B", "c-d", "é", "x1", "The"]) for _ in range(n))
    items = [(i, text(draw.randint(4, 9))) for i in range(12)] + [(90, "Rare"), (91, None), (92, "..."), (93, "rare"), (None, "q")]
    docs = [text(draw.randint(0, 80)) + draw.choice(["", " rare. ", " zz "]) + text(draw.randint(0, 9)) for _ in range(60)]
    docs += [None, "", "!!", docs[0], docs[0]]
    df = spark.createDataFrame(list(enumerate(docs)), "id int, text string").repartition(3)
    found = find_benchmark_passages(df, spark.createDataFrame(items, "item_id int, text string"), window=5, block_words=block_words)
    named = [i for i in items if i[0] is not None]
    for row in found.collect():
        count, hit, names = brute_force(row.text, named, 5)
        assert (row.n_words, row["items"]) == (count, names)
        assert {w for h in row.hits for w in range(h.first_word, h.last_word + 1)} == hit
        kept = [w for i, w in enumerate(words(row.text)) if i not in hit]
        assert words(without_hits(row.text, row.hits)) == kept


def test_odd_tables(spark):
    """Clashing column names, and empty tables on either side."""
    df = spark.createDataFrame([(1, "a b c", 7, 8)], "id int, text string, hits int, row int")
    items = spark.createDataFrame([(1, "b")], "item_id int, text string")
    assert find_benchmark_passages(df, items).columns == ["id", "text", "row", "n_words", "hits", "items"]
    assert find_benchmark_passages(df.limit(0), items).count() == 0
    assert find_benchmark_passages(df, items.limit(0)).first().hits == []
