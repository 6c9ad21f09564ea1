"""Hashed character n-gram counts of texts, and bounded samples of labelled texts to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.common import broadcast_if_small


def ngram_counts(text: bytes, classes: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Counts of the n-grams of the given sizes, in 2**bits slots; `classes` maps bytes to symbols."""
    symbols = classes[np.frombuffer(text, dtype=np.uint8)]
    total = np.zeros(1 << bits, dtype=np.float32)
    for size in sizes:
        if len(symbols) >= size:
            gram = np.full(len(symbols) - size + 1, size, dtype=np.uint32)
            for k in range(size):
                gram = gram * np.uint32(257) + symbols[k : k + len(gram)]
            total += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(32 - bits), minlength=1 << bits)
    return total


def sample_by(df: DataFrame, group: str, value: str, rows: int) -> DataFrame:
    """Distinct rows of `df`, about `rows` of each group at most, chosen by a hash of `value`.

    Groups are classes to learn, so their counts are few. Each counts its distinct values, however often they
    are repeated, which gives the share of values to take. No task has to hold or order a whole group. Equal values are taken or left together, and of equal rows one stays.
    """
    values = df.filter(F.col(group).isNotNull()).select(group, F.xxhash64(value).alias("hash")).distinct()
    counts = values.groupBy(group).count().collect()
    if not counts:
        return df.limit(0)
    share = F.coalesce(*[F.when(F.col(group) == name, F.lit(rows / n)) for name, n in counts])
    return df.filter(F.xxhash64(value) / 2.0**64 + 0.5 < share).distinct()


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """Documents with their `label` (0 or 1), for about `rows` keys of each label at most.

    The keys are chosen before the join, so that the texts of all documents stay where they are.
    """
    chosen = sample_by(labels.select(key, label).filter(F.col(label).isin(0, 1)), label, key, rows)
    return documents.join(broadcast_if_small(chosen), key)
