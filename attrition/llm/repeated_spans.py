"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of `length` bytes that also starts elsewhere, in the same text or in
another, is removed. All strings are judged on the input, so every copy of a passage goes.

The work follows bucket-pointer refinement of a suffix array, on sampled suffixes:

1. In every window of `length` bytes, the gram of GRAM bytes with the smallest hash is the window's
   anchor. Equal windows have equal anchors at the same place, so an anchor's gram is the initial
   bucket of all windows it stands for. One anchor stands for some 150 neighbouring windows.
2. A bucket with one anchor holds no repeat. Where all anchors of a bucket have the same
   surroundings, all their windows repeat.
3. Only buckets with differing surroundings need their text. There each suffix starts in the bucket
   of its first bytes, and is refined by the bucket of the suffix at a later offset, twice as far in
   each pass, until the buckets tell strings of `length` bytes apart.
4. A bucket with more than BUCKET_LIMIT different surroundings is not gathered in one task. Its
   windows are counted by their hashes in an ordinary aggregate.

Surroundings and windows are compared by 64-bit hashes within a bucket of a 64-bit gram hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.bytehash import TextHasher, mix
from attrition.llm.frames import nested, shared_folder, slices, stored, unnested
from attrition.sources.tables import read_table

LENGTH = 400
GRAM = 64
BUCKET_LIMIT = 8192
CHUNK_BYTES = 2_000_000
PARTS = 8

ANCHORS = "text_key binary, gram long, around long, anchor int, low int, high int, part int"
CONTEXTS = "gram long, around long, before int, content binary"
STARTS = "gram long, around long, firsts array<int>, lasts array<int>"


def anchors_of(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The anchors of one text: gram hash, hash of the surroundings, position, first and last window.

    The surroundings are all bytes of the anchor's windows. Ties go to the leftmost gram.
    """
    hasher = TextHasher(data)
    grams = hasher.windows(gram)
    width, windows = length - gram + 1, len(data) - length + 1
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, 2**64 - 1, dtype=np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + windows]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
    smallest = (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(smallest)) + 1
    low, high = np.append(0, cuts), np.append(cuts - 1, windows - 1)
    at = smallest[low]
    around = mix(hasher.ranges(low, high + length) + (at - low).astype(np.uint64))
    return grams[at].view(np.int64), around.view(np.int64), at, low, high


def find_anchors(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The anchors of every text; `part` deals the texts of a common passage out over PARTS tasks."""
    schema = pa.schema([("text_key", pa.binary()), ("gram", pa.int64()), ("around", pa.int64()),
                        ("anchor", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("part", pa.int32())])
    for batch in slices(batches):
        keys, found, counts = [], [], []
        for key, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = np.frombuffer(content.as_buffer(), dtype=np.uint8)
            if len(data) >= length:
                found.append(anchors_of(data, length, gram))
                keys.append(key)
                counts.append(len(found[-1][0]))
        if found:
            columns = [np.concatenate(part) for part in zip(*found, strict=True)]
            owners = np.repeat(np.arange(len(keys)), counts)
            text_keys = pa.array(keys, pa.binary()).take(pa.array(owners))
            columns.append(owners % PARTS)
            arrays = [text_keys, *[pa.array(c).cast(f.type) for c, f in zip(columns, list(schema)[1:], strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def repeated_starts(contents: list[bytes], buckets: np.ndarray, length: int, gram: int) -> list[np.ndarray]:
    """For each content, the window starts whose `length` bytes occur twice within the same bucket.

    Suffix buckets are refined by the bucket of the suffix at offset 64, 128, ... . Each pass reuses
    what the pass before found; suffixes alone in their bucket drop out.
    """
    sizes = np.array([len(c) for c in contents])
    first = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(contents), dtype=np.uint8)
    bucket = np.full(len(data), -1, dtype=np.int64)
    grams = TextHasher(data).windows(gram) if len(data) >= gram else np.zeros(0, dtype=np.uint64)
    inner = np.concatenate([np.arange(f, f + max(0, s - gram + 1)) for f, s in zip(first, sizes, strict=True)])
    owner = np.repeat(np.arange(len(contents)), np.maximum(0, sizes - gram + 1))
    active, key = inner, mix(grams[inner] + mix(buckets.astype(np.uint64))[owner])
    depth = gram
    while True:
        _, ids, counts = np.unique(key, return_inverse=True, return_counts=True)
        bucket[:] = -1
        repeated = counts[ids] > 1
        active = active[repeated]
        bucket[active] = ids[repeated]
        if depth == length or not len(active):
            break
        offset = min(depth, length - depth)
        end = (first + sizes)[np.searchsorted(first, active, side="right") - 1]
        active = active[active + offset + depth <= end]
        later = bucket[active + offset]
        active, later = active[later >= 0], later[later >= 0]
        key = mix(bucket[active].astype(np.uint64)) + later.astype(np.uint64)
        depth += offset
    own = np.searchsorted(first, active, side="right") - 1
    return np.split(active - first[own], np.searchsorted(own, np.arange(1, len(contents))))


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last values of the runs of consecutive integers."""
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)]


def refine_buckets(frames: Iterator[pd.DataFrame], length: int, gram: int) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by gram; whole buckets are refined together, some two megabytes at a time."""

    def refined(rows: pd.DataFrame) -> pd.DataFrame:
        starts = repeated_starts(rows["content"].tolist(), rows["gram"].to_numpy(), length, gram)
        out = [(g, a, *(x - b for x in runs(s))) for g, a, b, s
               in zip(rows["gram"], rows["around"], rows["before"], starts, strict=True) if len(s)]
        return pd.DataFrame(out, columns=["gram", "around", "firsts", "lasts"])

    held: list[pd.DataFrame] = []
    held_bytes = 0
    for frame in frames:
        bounds = np.flatnonzero(np.diff(frame["gram"].to_numpy())) + 1
        for part in np.split(np.arange(len(frame)), bounds):
            rows = frame.iloc[part]
            if held and held_bytes >= CHUNK_BYTES and held[-1]["gram"].iloc[0] != rows["gram"].iloc[0]:
                yield refined(pd.concat(held))
                held, held_bytes = [], 0
            if len(rows):
                held.append(rows)
                held_bytes += int(rows["content"].str.len().sum())
    if held:
        yield refined(pd.concat(held))


def single_windows(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            hashes = TextHasher(np.frombuffer(row.content, dtype=np.uint8)).windows(length)
            yield pd.DataFrame({"gram": row.gram, "around": row.around, "hash": hashes.view(np.int64),
                                "start": np.arange(len(hashes), dtype=np.int32) - row.before})


def cut_contexts(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(a["gram"], a["around"], a["anchor"] - a["low"], content[a["low"] : a["high"] + length])
                for content, anchors in zip(frame["content"], frame["anchors"], strict=True) for a in anchors]
        yield pd.DataFrame(rows, columns=["gram", "around", "before", "content"])


def character_edge(content: memoryview, at: int, step: int) -> int:
    """The nearest start of a UTF-8 character, or the text's end, from `at` in the step's direction."""
    while at < len(content) and content[at] & 0xC0 == 0x80:
        at += step
    return at


def cut_spans(batches: Iterator[pa.RecordBatch], length: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Adds the merged spans and the remaining bytes to rows that hold a text and its repeated starts."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in slices(batches):
        kept, spans, sizes = [], [], []
        for text, found in zip(batch.column("content"), batch.column("found").to_pylist(), strict=True):
            content = memoryview(text.as_buffer())
            merged: list[list[int]] = []
            ranges = sorted((f["low"], f["high"] + length) for f in found or ())
            if whole_characters:
                ranges = [(character_edge(content, low, -1), character_edge(content, high, 1)) for low, high in ranges]
            for low, high in ranges:
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            edges = [0, *[edge for pair in merged for edge in pair], len(content)]
            kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
            sizes.append(len(content))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()), pa.array(spans, span), pa.array(sizes, pa.int64())],
            names=["row", "kept", "spans", "n_bytes"])


def for_all_parts(df: DataFrame) -> DataFrame:
    """Every row once per part, so that a join on `part` too spreads the anchors of one common gram."""
    return df.withColumn("part", F.explode(F.lit(list(range(PARTS)))))


def remove_repeated_spans(df: DataFrame, text: str = "text", length: int = LENGTH, gram: int = GRAM,
                          bucket_limit: int = BUCKET_LIMIT, whole_characters: bool = False) -> DataFrame:
    """All rows of `df`, with the repeated byte spans of `text` found and cut out.

    In place of `text` it has `kept` (binary, the remaining UTF-8 bytes), `removed_spans` (array of start, end in bytes;
    maximal and in order) and `n_bytes` (long, the text's size). A null text counts as empty. Texts
    under `length` bytes lose nothing. Copies of a text, repeated rows included, are repeats of each
    other. Columns of these names are replaced; an empty table gives an empty result. The spans may
    cut a multi-byte character, unless `whole_characters` extends them to whole ones.
    """
    spark, folder = df.sparkSession, shared_folder(df.sparkSession)
    content = F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8")
    texts = df.select(F.unhex(F.md5(content)).alias("text_key"), content.alias("content"))
    anchors = stored(texts.mapInArrow(lambda b: find_anchors(b, length, gram), ANCHORS), folder, "anchors")

    # Buckets with more than one anchor; `mixed` where surroundings differ.
    buckets = anchors.groupBy("gram").agg(
        F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed")).filter("n > 1").drop("n")
    repeated = stored(anchors.join(for_all_parts(buckets), ["gram", "part"]), folder, "repeated")
    classes = stored(repeated.groupBy("gram", "around", "mixed").agg(
        (F.count("*") > 1).alias("whole"), F.min(F.struct("text_key", "anchor", "low", "high")).alias("one")), folder, "classes")
    wanted = classes.filter("mixed").select("one.text_key", F.struct("gram", "around", "one.anchor", "one.low", "one.high").alias("a"))
    wanted = wanted.groupBy("text_key").agg(F.collect_list("a").alias("anchors"))
    contexts = texts.join(wanted, "text_key").dropDuplicates(["text_key"]).select("content", "anchors")
    contexts = stored(contexts.mapInPandas(lambda f: cut_contexts(f, length), CONTEXTS), folder, "contexts")

    large = contexts.groupBy("gram").count().filter(F.col("count") > bucket_limit).select("gram")
    gathered = contexts.join(large, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    partly = gathered.mapInPandas(lambda f: refine_buckets(f, length, gram), STARTS)
    windows = contexts.join(large, "gram", "left_semi").mapInPandas(
        lambda f: single_windows(f, length), "gram long, around long, hash long, start int")
    twice = windows.groupBy("gram", "hash").count().filter("count > 1").drop("count")
    counted = windows.join(twice, ["gram", "hash"]).groupBy("gram", "around").agg(F.collect_list("start").alias("firsts"))
    partly = partly.unionByName(counted.withColumn("lasts", F.col("firsts")))

    # A surrounding that occurs twice repeats as a whole, whatever other texts share of it.
    verdicts = classes.select("gram", "around", "whole").join(partly, ["gram", "around"], "left")
    parts = F.transform(F.arrays_zip("firsts", "lasts"), lambda s: F.struct(
        (F.col("anchor") + s["firsts"]).alias("low"), (F.col("anchor") + s["lasts"]).alias("high")))
    found = repeated.join(for_all_parts(verdicts), ["gram", "around", "part"]).select(
        "text_key", F.explode(F.when(F.col("whole"), F.array(F.struct("low", "high"))).otherwise(parts)).alias("f"))
    found = found.groupBy("text_key").agg(F.collect_set("f").alias("found"))

    rows = nested(df, leave_out=text, text_key=F.unhex(F.md5(content)), content=content).join(found, "text_key", "left")
    row_type = rows.schema["row"].dataType
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([T.StructField("row", row_type), T.StructField("kept", T.BinaryType()),
                           T.StructField("spans", T.ArrayType(span)), T.StructField("n_bytes", T.LongType())])
    result = rows.select("row", "content", "found").mapInArrow(lambda b: cut_spans(b, length, whole_characters), schema)
    return unnested(result, kept=F.col("kept"), removed_spans=F.col("spans"), n_bytes=F.col("n_bytes"))


def repeated_span_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many the removal of repeated 400-byte strings takes, the rest's digest."""
    result = remove_repeated_spans(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return result.select("doc_id", "n_bytes", removed.alias("n_removed"),
                         F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
