"""Packing: every token exactly once, no gaps, and the tokenizer's own ids."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from attrition.llm.packing import TOKENIZER_FILE, first_fit_decreasing, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_first_fit_decreasing_is_first_fit():
    sizes = [random.Random(1).randint(1, 50) for _ in range(300)]
    bins = []
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fitting = next((b for b in bins if sum(sizes[j] for j in b) + sizes[i] <= 64), None)
        if fitting is None:
            bins.append(fitting := [])
        fitting.append(i)
    assert first_fit_decreasing(sizes, 64) == bins


def test_round_trip(spark):
    """Made-up texts with odd white space, accents, special-token strings, repeated rows and nulls."""
    draw = random.Random(2)
    words = ["The", "don't", "naïve", "x1", "42", "...", "\x1c", "é", "́", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "漢字", "🙂", "ΑΣ"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "\n", "\t", "  "]) for _ in range(draw.choice([1, 9, 80, 400]))) for _ in range(50)]
    texts += [None, "", texts[3], texts[3]]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id int, text string, offset int").repartition(3)
    rows = pack_documents(df, PATH, length=256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        documents[row.id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(documents[i])
        assert [x for _, ids, _ in pieces for x in ids] == expected
        assert {n for _, _, n in pieces} == {len(expected)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    assert pack_documents(df.limit(0), PATH).count() == 0
