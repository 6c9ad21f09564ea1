"""Language of texts by the nearest centroid of character n-gram vectors.

A text is the normalised TF-IDF vector of its letter n-grams. Document frequencies count every text that
may be learned from. Each language has several centroids, found by clustering a bounded sample of its
texts, since one language holds several kinds of text. A text gets the language of the centroid with the
highest cosine. One that is farther from it than almost all of the sample is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import nested, slices, unnested
from attrition.llm.ngrams import ngram_counts, sample_by
from attrition.sources.tables import read_table

BITS = 12
SIZES = (1, 2, 3)
CENTROIDS = 4
# Centroids are learned from about so many texts per language at most.
SAMPLE_ROWS = 300
FARTHEST = 0.995

# Letters in lower case and all bytes beyond ASCII count; everything else is one symbol, 0.
LETTERS = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], dtype=np.uint32)


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(1 << BITS, dtype=np.int64), 0
    for batch in slices(batches):
        for text in batch.column(0):
            total += ngram_counts(text.as_buffer(), LETTERS, SIZES, BITS) > 0
            texts += 1
    slots = np.append(np.flatnonzero(total), -1)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.append(total[slots[:-1]], texts))], names=["slot", "n"])


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit centroids of unit vectors, by spherical k-means from mutually distant texts."""
    chosen = [0]
    for _ in range(min(count, len(vectors)) - 1):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centres = vectors[sorted(set(chosen))]
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


class LanguageModel:
    def __init__(self, weights: np.ndarray, samples: dict[str, list[bytes]]):
        self.weights, self.languages, centres, limits = weights, [], [], []
        for language, texts in sorted(samples.items()):
            vectors = self.vectors(texts)
            found = cluster(vectors, CENTROIDS)
            centres.append(found)
            limits += [float(np.quantile(1 - (vectors @ found.T).max(axis=1), FARTHEST))] * len(found)
            self.languages += [language] * len(found)
        self.centres, self.limits = np.concatenate(centres), np.array(limits)

    def vectors(self, texts: list[bytes]) -> np.ndarray:
        found = np.stack([ngram_counts(text, LETTERS, SIZES, BITS) for text in texts])
        found = np.log1p(found) * self.weights
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def nearest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.vectors(texts) @ self.centres.T
        return cosines.argmax(axis=1), cosines.max(axis=1)


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """A model of the languages in `labelled`, or None where no row has both text and language."""
    rows = labelled.select(F.encode(F.col(f"`{text}`"), "UTF-8").alias("text"), F.col(f"`{language}`").alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    counts = rows.select("text").mapInArrow(document_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect()
    frequency = {slot: n for slot, n in counts}
    texts = frequency.pop(-1, 0)
    if not texts:
        return None
    weights = np.full(1 << BITS, np.log1p(texts), dtype=np.float32)
    for slot, n in frequency.items():
        weights[slot] = np.log((1 + texts) / (1 + n)) + 0.1
    samples: dict[str, list[bytes]] = {}
    for text, name in sorted((bytes(r.text), r.lang) for r in sample_by(rows, "lang", "text", SAMPLE_ROWS).collect()):
        samples.setdefault(name, []).append(text)
    return LanguageModel(weights, samples)


def identify_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """All rows and columns of `df`, with the language of `text`.

    Adds `lang_pred` (a learned language, or `und` for a text that is null or has no letter), `score`
    (cosine with the nearest centroid, 0 to 1; 0 for `und`) and `rejected` (boolean, farther from the
    centroid than almost all texts learned from; `und` counts as rejected). Without a model all is
    `und`. Columns with the results' names are replaced.
    """
    known = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    rows = nested(df, text=F.when(known, F.encode(F.col(f"`{text}`"), "UTF-8")))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            texts = batch.column("text")
            names, scores, rejected = ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
            used = [i for i, t in enumerate(texts) if t.is_valid and model]
            if used:
                nearest, cosine = model.nearest([texts[i].as_buffer() for i in used])
                scores[used] = np.clip(cosine, 0, 1)
                rejected[used] = 1 - cosine > model.limits[nearest]
                for i, k in zip(used, nearest, strict=True):
                    names[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names), pa.array(scores), pa.array(rejected)], names=schema.names)

    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("lang_pred string, score double, rejected boolean").fields])
    return unnested(rows.mapInArrow(run, schema), **{n: F.col(n) for n in schema.names[1:]})


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the predicted language; a third of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(documents.filter("not held_out"))
    return identify_language(documents.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
