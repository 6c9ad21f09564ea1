"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, as a stored table, and returns documents with the columns it
got; the last returns the pieces of packed sequences.

    import corpus_pipeline
    pieces = corpus_pipeline.run(spark, "/data/tables")

The folder holds `documents.parquet`, `labels.parquet` (doc_id, quality) and `benchmark.parquet`
(item_id, text). TOKENIZER_DIR names the folder of the tokenizer file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import decontamination, near_duplicates, packing, quality, repeated_spans
from attrition.llm.frames import shared_folder, stored
from attrition.llm.ngrams import labelled_sample
from attrition.sources.tables import read_table

# Repeated passages of some 40 words or more are cut.
PASSAGE_BYTES = 240


def wrapped(docs: DataFrame, *inputs: str) -> DataFrame:
    """The columns an operator reads, beside all others as one: its results then can't replace any of them."""
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in inputs])
    return docs.select(others.alias("other_columns"), *inputs)


def same_columns(found: DataFrame, docs: DataFrame, *inputs: str) -> DataFrame:
    """Documents with the columns they came with; a character count follows its text."""
    columns = {name: F.col(name) if name in inputs else F.col("other_columns").getField(name) for name in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[value.alias(name) for name, value in columns.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null text is judged as an empty one. Repeated rows get equal verdicts, so all or none of them stay.
    """
    labels = read_table(spark, sf_dir, "labels")
    model = quality.fit_quality(labelled_sample(docs.select("doc_id", "text"), labels, "quality", quality.SAMPLE_ROWS))
    inputs = ("text", "source", "lang")
    scored = quality.score_quality(wrapped(docs, *inputs), model, host="source", path="lang")
    return same_columns(scored.filter("accepted"), docs, *inputs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, of repeated rows too. Texts without words all stay."""
    return near_duplicates.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere.

    All copies of a passage go, so a text may end up empty, and long repeated rows do. A null text becomes empty.
    """
    found = repeated_spans.remove_repeated_spans(wrapped(docs, "text"), length=PASSAGE_BYTES, whole_characters=True)
    return same_columns(found.withColumn("text", F.col("kept").cast("string")), docs, "text")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items. A null text stays null; repeated rows are cut alike."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = decontamination.find_benchmark_passages(wrapped(docs, "text"), benchmark, cut=True)
    return same_columns(found, docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4096. A null or empty text has its end token only."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack_documents(docs.select("doc_id", "text"), path)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each stage's result is stored before the next one reads it."""
    folder = shared_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
