"""Toxicity of texts, by a recurrent network over all overlapping windows of words.

The network (see `recurrent`) is trained on windows of a bounded sample of labelled texts. A text is
scored in windows of WINDOW words, each half over the next, from its first word to its last. The highest
and the mean chance of its windows give the text's score, by a logistic layer that is fitted on another
part of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import nested, slices, unnested
from attrition.llm.ngrams import labelled_sample, sample_by
from attrition.llm.recurrent import GatedNetwork, sigmoid, slots, word_inputs
from attrition.sources.tables import read_table

WINDOW = 32
# The network is learned from about so many labelled texts per class at most, and so many windows of each.
SAMPLE_ROWS = 1500
SAMPLE_WINDOWS = 2
ROUNDS, EPOCHS = 4, 4
WINDOWS_AT_ONCE = 8192


def window_starts(words: int) -> np.ndarray:
    """Starts of half-overlapping windows that cover all words; one window for a short text."""
    return np.arange(0, max(1, words - WINDOW // 2), WINDOW // 2)


def text_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of all texts (hashes, spelled), and each window's words, valid places and text."""
    found = [word_inputs(text) for text in texts]
    hashes = np.concatenate([np.zeros(1, np.uint64), *[h for h, _ in found]])
    spelled = np.concatenate([np.zeros((1, found[0][1].shape[1]), np.uint8), *[p for _, p in found]])
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    at, valid, owner, before = [], [], [], 1
    for i, (own, _) in enumerate(found):
        starts = window_starts(len(own))
        place = starts[:, None] + np.arange(WINDOW)
        valid.append(place < len(own))
        at.append(np.where(valid[-1], place + before, 0))
        owner.append(np.full(len(starts), i))
        before += len(own)
    return hashes[first], spelled[first], number[np.concatenate(at).T], np.concatenate(valid).T, np.concatenate(owner)


class ToxicityModel:
    def __init__(self, texts: list[bytes], labels: np.ndarray, shares: np.ndarray):
        """`shares` has how many texts of all each label stands for, to undo the even sample."""
        halves = np.arange(len(texts)) % 3 > 0
        self.network = GatedNetwork()
        hashes, spelled, windows, valid, owner = text_windows([t for t, h in zip(texts, halves, strict=True) if h])
        words, grams = slots(hashes, spelled)
        y = labels[halves].astype(np.float32)
        # A toxic text has harmless windows too. After a first round over random windows, the windows of
        # each text that look most toxic are used: in toxic texts the likely cause, in others the hardest.
        rank = np.random.default_rng(3).random(len(owner))
        for _ in range(ROUNDS):
            order = np.lexsort((-rank, owner))
            chosen = order[np.arange(len(owner)) - np.searchsorted(owner[order], owner[order]) < SAMPLE_WINDOWS]
            self.network.train(words[windows[:, chosen]], grams[windows[:, chosen]], valid[:, chosen], y[owner[chosen]], EPOCHS)
            rank = self.window_odds(hashes, spelled, windows, valid)

        rest = ~halves if len(set(labels[~halves].tolist())) == 2 else halves | True
        x = self.text_features([t for t, r in zip(texts, rest, strict=True) if r])
        y = labels[rest]
        weight = np.where(y == 1, shares[1] / max((y == 1).sum(), 1), shares[0] / max((y == 0).sum(), 1))
        weight *= len(y) / weight.sum()
        self.weights = np.zeros(x.shape[1])
        for _ in range(25):
            chance = sigmoid(x @ self.weights)
            curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(self.weights))
            self.weights -= np.linalg.solve(curve, x.T @ (weight * (chance - y)) + 0.1 * self.weights)

    def window_odds(self, hashes: np.ndarray, spelled: np.ndarray, windows: np.ndarray, valid: np.ndarray) -> np.ndarray:
        projections = self.network.projections(*slots(hashes, spelled))
        parts = [slice(a, a + WINDOWS_AT_ONCE) for a in range(0, windows.shape[1], WINDOWS_AT_ONCE)]
        return np.concatenate([self.network.scores(projections, windows[:, p], valid[:, p]) for p in parts])

    def text_features(self, texts: list[bytes]) -> np.ndarray:
        *inputs, owner = text_windows(texts)
        chance = sigmoid(self.window_odds(*inputs).astype(np.float64))
        first = np.searchsorted(owner, np.arange(len(texts)))
        counts = np.diff(np.append(first, len(owner)))
        highest, mean = np.maximum.reduceat(chance, first), np.add.reduceat(chance, first) / counts
        odds = lambda share: np.log((share + 1e-3) / (1 - share + 1e-3))
        return np.column_stack([np.ones(len(texts)), odds(highest), odds(mean), np.log(counts)])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.text_features(texts) @ self.weights)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic",
                 shares: dict[int, int] | None = None) -> ToxicityModel | None:
    """A model from rows with label 1 (toxic) or 0, or None where either kind is missing.

    `shares` has how often each label occurs, where `labelled` is a sample with other shares.
    """
    rows = labelled.select(F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8").alias("text"), F.col(f"`{label}`").alias("label"))
    rows = rows.filter("label in (0, 1)")
    shares = shares or dict(rows.groupBy("label").count().collect())
    sample = sorted((bytes(r.text), r.label) for r in sample_by(rows, "label", "text", SAMPLE_ROWS).collect())
    if len({label for _, label in sample}) < 2:
        return None
    order = np.random.default_rng(4).permutation(len(sample))
    return ToxicityModel([sample[i][0] for i in order], np.array([sample[i][1] for i in order]), np.array([shares[0], shares[1]]))


def score_toxicity(df: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """All rows and columns of `df`, with `score` (0 to 1, higher for toxic) and `predicted` (0 or 1).

    A null text counts as empty; a text without words is one empty window. Without a model all scores
    are 0. Equal texts get equal scores. Columns with the results' names are replaced.
    """
    rows = nested(df, text=F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 250):
            texts = [t.as_buffer() for t in batch.column("text")]
            found = shared.value.scores(texts) if shared.value and texts else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found)], names=["row", "score"])

    result = rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
    return unnested(result, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its toxicity; a fifth of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, base_dir, "labels").filter(~held_out & F.col("toxic").isin(0, 1))
    shares = dict(labels.groupBy("toxic").count().collect())
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", SAMPLE_ROWS), shares=shares)
    return score_toxicity(documents, model).select("doc_id", "held_out", "score", "predicted")
