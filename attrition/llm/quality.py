"""Text quality: each document's own evidence, combined with what its site is known for.

A logistic classifier over the shapes of characters (case, digits, each kind of punctuation) and
words repeated in a row gives each document's evidence. Sites form two levels, host and path, such as a source and its sections. Their
shares of good documents are posterior means: a path's share is shrunk toward its host's, and a host's
toward the share of all documents. How strongly is estimated from how much the hosts differ (empirical
Bayes), so that a site with few documents says little. The final odds are the document's likelihood
ratio times its site's odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import nested, shared_folder, slices, stored, unnested
from attrition.llm.ngrams import labelled_sample, ngram_counts, sample_by
from attrition.operators.common import broadcast_if_small
from attrition.sources.tables import read_table

BITS = 10
SIZES = (1, 2, 3)
# The classifier is learned from about so many labelled texts per class at most.
SAMPLE_ROWS = 1500
# Texts with few n-grams give little evidence: as if so many more had none of the known shapes.
SHORT_GRAMS = 200
# Bounds of the number of documents that a prior share weighs as much as.
WEAKEST, STRONGEST = 5.0, 10_000.0

# Letters by case, digits, and bytes beyond ASCII are one symbol each; other characters stay themselves.
SHAPES = np.array([1 if chr(b).islower() and b < 128 else 2 if b < 128 and chr(b).isupper() else 3 if b < 128 and chr(b).isdigit()
                   else 4 if b >= 128 else b + 5 for b in range(256)], dtype=np.uint32)


class QualityModel:
    """Logistic regression with an L2 penalty, fitted by Newton steps."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, penalty: float = 1.0):
        x, y = self.features(texts), labels.astype(np.float64)
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        weights = np.zeros(x.shape[1])
        for _ in range(12):
            chance = 1 / (1 + np.exp(-(x @ weights)))
            curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(len(weights))
            weights -= np.linalg.solve(curve, x.T @ (chance - y) + penalty * weights)
        self.weights = weights

    @staticmethod
    def features(texts: list[bytes]) -> np.ndarray:
        counts = np.stack([ngram_counts(text, SHAPES, SIZES, BITS) for text in texts]).astype(np.float64)
        counts = np.sqrt(counts / (counts.sum(axis=1, keepdims=True) + SHORT_GRAMS)) * 10
        words = [bytes(text).split() for text in texts]
        stutter = [10 * sum(map(eq, w, w[1:])) / (len(w) + 10) for w in words]
        return np.column_stack([counts, stutter, np.ones(len(counts))])

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Log-likelihood ratio of good against bad text."""
        return np.clip(self.features(texts) @ self.weights - self.base, -30, 30)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel | None:
    """A classifier from rows with label 1 (good) or 0, or None where either kind is missing."""
    rows = labelled.select(F.encode(F.col(f"`{text}`"), "UTF-8").alias("text"), F.col(f"`{label}`").alias("label"))
    sample = sample_by(rows.filter("text is not null and label in (0, 1)"), "label", "text", SAMPLE_ROWS).collect()
    labels = np.array([r.label for r in sample])
    return QualityModel([bytes(r.text) for r in sample], labels) if len(set(labels.tolist())) == 2 else None


def with_evidence(rows: DataFrame, model: QualityModel | None) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)
    names = [n for n in rows.columns if n != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.as_buffer() for t in batch.column("text")]
            found = shared.value.evidence(texts) if shared.value and texts else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(found)], names=[*names, "evidence"])

    schema = T.StructType([*[rows.schema[n] for n in names], T.StructField("evidence", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def site_shares(documents: DataFrame) -> DataFrame:
    """Posterior share of good documents per `host` and `path`, from each document's `chance`."""
    paths = documents.groupBy("host", "path").agg(F.sum("chance").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    mean, share = F.sum("host_good") / F.sum("host_n"), F.col("host_good") / F.col("host_n")
    # Differences between hosts beyond those that chance alone would make.
    totals = hosts.agg(mean.alias("mean"), F.sum("host_n").alias("n"), F.count("*").alias("hosts"),
                       (F.sum(F.col("host_n") * share * share) / F.sum("host_n") - mean * mean).alias("spread")).first()
    average = min(max(totals["mean"] if totals["mean"] is not None else 0.5, 1e-3), 1 - 1e-3)
    within = average * (1 - average)
    between = max((totals["spread"] or 0) - within * totals["hosts"] / max(totals["n"] or 1, 1), 1e-9)
    strength = min(max(within / between - 1, WEAKEST), STRONGEST)
    host_share = (F.col("host_good") + strength * average) / (F.col("host_n") + strength)
    path_share = (F.col("good") + strength * F.col("host_share")) / (F.col("n") + strength)
    return paths.join(hosts.withColumn("host_share", host_share), "host").select(
        "host", "path", odds(path_share).alias("site_odds"))


def score_quality(df: DataFrame, model: QualityModel | None, host: str, path: str, text: str = "text") -> DataFrame:
    """All rows and columns of `df`, with the quality of `text` given its site.

    Adds `quality_score` (0 to 1) and `accepted` (whether it reaches 0.5). A null text counts as empty.
    Null hosts and paths are sites like any other. Without a model, a document has only its site's
    share, which is then one half. Repeated rows get equal scores. Columns with the results' names are
    replaced.
    """
    site = {n: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for n, c in (("host", host), ("path", path))}
    content = F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8")
    base = F.lit(model.base if model else 0.0)
    chances = with_evidence(df.select(*[c.alias(n) for n, c in site.items()], content.alias("text")), model)
    chances = chances.withColumn("chance", 1 / (1 + F.exp(-(F.col("evidence") + base))))
    shares = stored(site_shares(chances), shared_folder(df.sparkSession), "shares")
    rows = with_evidence(nested(df, **site, text=content), model)
    rows = rows.join(broadcast_if_small(shares), ["host", "path"], "left")
    score = 1 / (1 + F.exp(-(F.col("evidence") + F.col("site_odds"))))
    return unnested(rows, quality_score=score, accepted=score >= 0.5)


def document_quality_model(spark: SparkSession, base_dir: str) -> QualityModel | None:
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return fit_quality(labelled_sample(documents, read_table(spark, base_dir, "labels"), "quality", SAMPLE_ROWS))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its quality, given its source and, within the source, its language."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = score_quality(documents, document_quality_model(spark, base_dir), host="source", path="lang")
    return scored.select("doc_id", "quality_score", "accepted")
