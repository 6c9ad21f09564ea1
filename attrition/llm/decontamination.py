"""Finds benchmark passages in a corpus with one FM-index per shard of training text.

A shard is a batch of documents inside a task. Its index covers words, not letters, and only stretches
that can hold an occurrence: runs of words that all appear in the benchmark, at least as long as the
shortest window. All other words can't be part of any occurrence.

The index is the Burrows-Wheeler transform of the shard's word numbers with a wavelet tree for ranks.
Backward search takes all benchmark windows at once, from their last word to their first. Occurrences
are located by walking back to the nearest sampled suffix position, and their spans are merged.

The benchmark reaches the tasks in blocks of at most BLOCK_WORDS words, each broadcast on its own, so
that no broadcast grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.bytehash import TextHasher, word_bounds
from attrition.llm.frames import nested, slices, unnested
from attrition.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 2_000_000
SHARD_ROWS = 2000
SAMPLE = 8

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; letters count in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()), T.StructField("last_word", T.IntegerType()),
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of one text."""
    data = LOWER[data]
    starts, ends = word_bounds(data, IS_WORD)
    return TextHasher(data).ranges(starts, ends), starts, ends


class WaveletTree:
    """Counts how often a symbol occurs before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, self.zeros = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append(np.append(0, np.cumsum(ones)))
            self.zeros.append(len(symbols) - self.levels[-1][-1])
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        first, last = np.zeros_like(positions), positions
        for level, (ones, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            up = (symbols >> (len(self.levels) - 1 - level)) & 1 == 1
            first = np.where(up, zeros + ones[first], first - ones[first])
            last = np.where(up, zeros + ones[last], last - ones[last])
        return last - first


class FMIndex:
    """An index over integers from 1 up, in runs that end with a 0; symbol 0 never matches."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order, rank, width = None, np.append(symbols, 0), 1
        while order is None or width < len(symbols) and rank.max() < len(symbols) - 1:
            later = np.zeros_like(rank)
            if order is not None:
                later[:-width] = rank[width:]
                width *= 2
            key = rank * (rank.max() + later.max() + 2) + later
            _, rank = np.unique(key, return_inverse=True)
            order = np.argsort(rank, kind="stable")
        text = np.append(symbols, 0)
        self.positions = np.where(order % SAMPLE == 0, order, -1)
        self.transform = text[order - 1]
        self.tree = WaveletTree(self.transform, max(1, int(n_symbols).bit_length()))
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=n_symbols + 1)))

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each pattern; patterns are rows, aligned to the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.transform))
        for back in range(1, patterns.shape[1] + 1):
            at = np.flatnonzero((lengths >= back) & (low < high))
            if not len(at):
                break
            symbol = patterns[at, -back]
            low[at] = self.before[symbol] + self.tree.rank(symbol, low[at])
            high[at] = self.before[symbol] + self.tree.rank(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by steps back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(self.positions[rows] < 0)):
            symbol = self.transform[rows[open_rows]]
            rows[open_rows] = self.before[symbol] + self.tree.rank(symbol, rows[open_rows])
            steps[open_rows] += 1
        return self.positions[rows] + steps


class Phrases:
    """The distinct windows of a block of benchmark items, as numbers of their vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashed = [(item, words_of(np.frombuffer(text.encode(), dtype=np.uint8))[0]) for item, text in items]
        hashed = [(item, words) for item, words in hashed if len(words)]
        self.vocabulary = np.unique(np.concatenate([w for _, w in hashed])) if hashed else np.zeros(0, np.uint64)
        slots = np.zeros(1 << 20, dtype=bool)
        slots[self.vocabulary >> np.uint64(44)] = True
        self.slots = slots
        owners: dict[bytes, set[str]] = {}
        for item, words in hashed:
            numbers = (np.searchsorted(self.vocabulary, words) + 1).astype(np.int64)
            size = min(window, len(numbers))
            for i in range(len(numbers) - size + 1):
                owners.setdefault(numbers[i : i + size].tobytes(), set()).add(item)
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) // 8 for p in owners], dtype=np.int64)
        self.patterns = np.zeros((len(owners), window), dtype=np.int64)
        for row, pattern in enumerate(owners):
            numbers = np.frombuffer(pattern, dtype=np.int64)
            self.patterns[row, window - len(numbers) :] = numbers

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number, 0 for a word that no item has."""
        found = np.zeros(len(words), dtype=np.int64)
        maybe = np.flatnonzero(self.slots[words >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary, words[maybe])
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == words[maybe] if len(self.vocabulary) else np.zeros(0, dtype=bool)
        found[maybe[known]] = at[known] + 1
        return found


def search_shard(batch: pa.RecordBatch, phrases: Phrases) -> list[dict]:
    """Per document of the shard: its word count, merged hits, and the items found."""
    results, symbols, documents, offsets = [], [np.zeros(1, np.int64)], [np.full(1, -1)], [np.zeros(1, np.int64)]
    shortest = phrases.lengths.min() if len(phrases.lengths) else 0
    for number, text in enumerate(batch.column("text")):
        words, starts, ends = words_of(np.frombuffer(text.as_buffer() if text.is_valid else b"", dtype=np.uint8))
        results.append({"n_words": len(words), "hits": [], "items": []})
        if not shortest or len(words) < shortest:
            continue
        numbers = phrases.numbers(words)
        edge = np.diff(np.concatenate([[0], numbers > 0, [0]]).astype(np.int8))
        for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
            if b - a >= shortest:
                symbols.append(np.append(numbers[a:b], 0))
                documents.append(np.full(b - a + 1, number))
                offsets.append(np.arange(a, b + 1))
    if len(symbols) == 1:
        return results
    document, offset = np.concatenate(documents), np.concatenate(offsets)
    index = FMIndex(np.concatenate(symbols), len(phrases.vocabulary))
    low, high = index.search(phrases.patterns, phrases.lengths)
    pattern = np.repeat(np.arange(len(low)), high - low)
    rows = np.arange(len(pattern)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
    position = index.locate(rows)
    order = np.lexsort((offset[position], document[position]))
    items: dict[int, set[str]] = {}
    spans: dict[int, list[list[int]]] = {}
    for p, at in zip(pattern[order], position[order], strict=True):
        number, first = int(document[at]), int(offset[at])
        last = first + int(phrases.lengths[p]) - 1
        items.setdefault(number, set()).update(phrases.owners[p])
        merged = spans.setdefault(number, [])
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    for number, merged in spans.items():
        _, starts, ends = words_of(np.frombuffer(batch.column("text")[number].as_buffer(), dtype=np.uint8))
        results[number]["hits"] = [{"first_word": a, "last_word": b, "start": int(starts[a]), "end": int(ends[b])} for a, b in merged]
        results[number]["items"] = sorted(items[number])
    return results


def union_hits(a: list[dict], b: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for hit in sorted([*a, *b], key=lambda h: h["first_word"]):
        if merged and hit["first_word"] <= merged[-1]["last_word"] + 1:
            if hit["last_word"] > merged[-1]["last_word"]:
                merged[-1] |= {"last_word": hit["last_word"], "end": hit["end"]}
        else:
            merged.append(dict(hit))
    return merged


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        if row[0] is not None and row[1]:
            block.append((row[0], row[1]))
            size += row[1].count(" ") + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS,
                            cut: bool = False) -> DataFrame:
    """All rows and columns of `df`, with the benchmark windows found in `text`.

    A window is `window` consecutive words of an item; a shorter item is one window. Adds `n_words`
    (long), `hits` (array of first_word, last_word and their start and end in UTF-8 bytes; merged and in
    order) and `items` (sorted item names as text). A null or empty text has no words, and a null or
    wordless item no window. Repeated rows and items give repeated or equal results. Columns with the
    results' names are replaced. With `cut`, the hits are also cut out of `text` itself.
    """
    context = df.sparkSession.sparkContext
    blocks = [context.broadcast(Phrases(b, window)) for b in benchmark_blocks(benchmark, item, item_text, block_words)]
    blocks = blocks or [context.broadcast(Phrases([], window))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hit = pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")])
        kinds = {"n_words": pa.int64(), "hits": pa.list_(hit), "items": pa.list_(pa.string())}
        for batch in slices(batches, SHARD_ROWS):
            found = search_shard(batch, blocks[0].value)
            for block in blocks[1:]:
                for one, more in zip(found, search_shard(batch, block.value), strict=True):
                    one["hits"], one["items"] = union_hits(one["hits"], more["hits"]), sorted({*one["items"], *more["items"]})
            columns = [pa.array([f[name] for f in found], kind) for name, kind in kinds.items()]
            left = [without_hits(t.as_py(), f["hits"]) if cut and f["hits"] else None for t, f in zip(batch.column("text"), found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns, pa.array(left, pa.string())], names=["row", *kinds, "left"])

    rows = nested(df, text=F.col(f"`{text}`"))
    result = rows.mapInArrow(search, T.StructType([rows.schema["row"], *FOUND.fields, T.StructField("left", T.StringType())]))
    found = unnested(result, n_words=F.col("n_words"), hits=F.col("hits"), items=F.col("items"))
    if cut:
        remaining = F.coalesce("left", F.col("row").getField(text)).alias(text)
        kept = [remaining if c == text else F.col("row").getField(c).alias(c) for c in found.columns[:-3]]
        return result.select(*kept, "n_words", "hits", "items")
    return found


def without_hits(text: str, hits: list | None) -> str | None:
    """The text without its hits; the words beside a hit stay apart."""
    if not hits:
        return text
    data, kept, at = text.encode(), [], 0
    for hit in hits:
        kept.append(data[at : hit["start"]])
        at = hit["end"]
    return b"".join([*kept, data[at:]]).decode()


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many of its words lie in ten-word windows of benchmark items, and of which items."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last_word"] - h["first_word"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
