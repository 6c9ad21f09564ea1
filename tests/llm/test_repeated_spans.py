"""Repeated-span removal against a brute-force count of all windows."""

import random
from collections import Counter

import pytest

from attrition.llm.repeated_spans import remove_repeated_spans


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


def invented_texts():
    """Made-up texts: shared passages in varied surroundings, copies, runs of one letter, odd rows."""
    draw = random.Random(5)
    letters = "abcdeé "
    text = lambda n: "".join(draw.choice(letters) for _ in range(n))
    passages = [text(n) for n in (45, 60, 95, 150, 300)]
    texts = [text(draw.randint(0, 60)) + draw.choice(passages) + text(draw.randint(0, 60)) for _ in range(60)]
    texts += [p[7:] + q[:-9] for p in passages for q in passages]
    return [*texts, texts[0], texts[0], None, "", "a" * 500, "ab" * 30, "short", passages[4], text(3000)]


@pytest.mark.parametrize("bucket_limit", [8192, 3])
def test_equals_brute_force(spark, bucket_limit):
    texts = invented_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(5)
    rows = remove_repeated_spans(df, length=40, gram=8, bucket_limit=bucket_limit).collect()
    expected = brute_force(texts, 40)
    assert len(rows) == len(texts)
    for row in rows:
        assert bytes(row.kept) == expected[row.id]
        assert row.n_bytes - sum(s.end - s.start for s in row.removed_spans) == len(row.kept)


def test_odd_tables(spark):
    """Repeated rows, null ids and columns named like the results or the internals."""
    rows = [(None, "x" * 40 + "y", 1, "k"), (None, "x" * 40 + "y", 1, "k"), (3, None, None, None)]
    df = spark.createDataFrame(rows, "id int, text string, kept int, gram string")
    result = remove_repeated_spans(df, length=40, gram=8)
    assert result.columns == ["id", "gram", "kept", "removed_spans", "n_bytes"]
    assert sorted(bytes(r.kept) for r in result.collect()) == [b"", b"", b""]
    assert remove_repeated_spans(df.limit(0), length=40, gram=8).count() == 0
