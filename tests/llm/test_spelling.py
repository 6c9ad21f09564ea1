"""Spellings against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from attrition.llm.spelling import Acceptor, group_spellings, letter_runs


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected_rows(counts, min_length, min_count, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return rows


def test_acceptor_shares_endings():
    acceptor = Acceptor()
    first, second = acceptor.add(["bands", "hands", "sands"]), acceptor.add(["ands", "lands"])
    assert len(acceptor.states) == 7
    pairs = [frozenset(p) for p in acceptor.near_pairs(first)]
    assert len(pairs) == 3 == len(set(pairs))
    assert list(acceptor.near_pairs(second)) == [("lands", "ands")]


@pytest.mark.parametrize("group_words", [20_000, 3])
def test_equals_all_pairs(spark, group_words):
    """Made-up words of few letters, so that many are near, with runs of one letter and non-ASCII letters."""
    draw = random.Random(12)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(2, 7))) for _ in range(1500)] + ["a" * n for n in range(3, 12)] * 3
    words += [w for w in ("station", "statiom", "stattion", "ststion") for _ in range(draw.randint(2, 60))]
    counts = Counter(words)
    df = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int").repartition(5)
    found = {tuple(r) for r in group_spellings(df, min_length=4, min_count=2, ratio=2, group_words=group_words).collect()}
    assert found == expected_rows(counts, 4, 2, 2)


def test_letter_runs_and_odd_tables(spark):
    """Null, empty and very long texts, and a column that has the result's name."""
    df = spark.createDataFrame([(1, "ÉTÉ d'Or—x²", 5), (2, None, 5), (3, "", 5), (4, "a" * 20_000 + " " + "a" * 20_001, 5)], "id int, text string, word int")
    runs = letter_runs(df)
    assert runs.columns == ["id", "word"]
    assert [r.word for r in runs.filter("id = 1").collect()] == ["ÉtÉ", "d", "or", "x"]
    found = group_spellings(runs, min_count=1).collect()
    assert sorted((r.n, r.n_near) for r in found) == [(1, 1), (1, 1)]
    assert group_spellings(runs.limit(0)).count() == 0
