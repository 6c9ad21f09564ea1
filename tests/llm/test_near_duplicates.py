"""Near-duplicate groups against a brute-force comparison of all shingle sets."""

import random
import re

import pytest

from attrition.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, words):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (key, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(key)
    return {key: (len(sets[i]), min(groups[find(i)])) for i, (key, _) in enumerate(rows)}


def invented_rows():
    """Made-up word salad with copies that differ in a few words, and odd texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 6)))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(draw.randint(3, 150))]
        for _ in range(draw.randint(1, 14)):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", "  \n", "one", "ONE", "a b", "a  b", texts[0], "É à", "é à"]
    draw.shuffle(texts)
    return [(i * 3 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("limit", [4096, 6])
def test_equals_brute_force(spark, limit):
    rows = invented_rows()
    result = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4, limit=limit)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()}
    assert found == brute_force(rows, 4)


def test_links_a_text_with_the_80_percent_it_contains(spark):
    """Made-up words; the shorter text has 4 of every 5 shingles of the longer one and no others."""
    rows = []
    for k in (1, 2, 7, 20, 60):
        words = [f"w{k}x{i}" for i in range(5 * k + 3)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[: 4 * k + 3]))]
    result = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()} == brute_force(rows, 4)
    assert {r.doc_id for r in result.filter("kept").collect()} == {key for key, _ in rows if key % 2 == 0}


def test_odd_tables(spark):
    """Repeated rows, null keys, clashing names and an empty table."""
    rows = [(None, "a b c d e f", 1), (5, "a b c d e f", 2), (5, "a b c d e f", 2), (None, None, 3), (None, "z", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    found = sorted((r.node, r.component_id, r.kept) for r in near_duplicate_groups(df).collect())
    assert found == [(1, 5, False), (2, 5, True), (2, 5, True), (3, None, True), (4, None, True)]
    assert near_duplicate_groups(df.limit(0)).count() == 0
