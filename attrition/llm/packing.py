"""Packs tokenized documents into sequences of fixed length.

Documents are dealt to tasks at random and packed in groups, each on its own: longest first, into the
first sequence with room (first-fit decreasing). A tournament tree over the sequences' free space finds
that sequence in a logarithmic number of steps. The few gaps left are closed by cutting a document of
the emptiest sequence. What remains of a group joins the next group of the same task; at the task's end
it is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.bytehash import TextHasher, word_bounds
from attrition.llm.frames import nested, slices, unnested
from attrition.sources.tables import read_table

LENGTH = 4096
END_OF_TEXT = 2
GROUP_ROWS = 2000
CACHED_WORDS = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"

# Kinds of bytes: 0 between words, 1 ASCII letters, 2 ASCII punctuation, 3 all others.
KINDS = np.array([0 if c in b" \n" else 1 if chr(c) in string.ascii_letters else 2 if chr(c) in string.punctuation else 3
                  for c in range(256)], dtype=np.uint8)
PUNCTUATION = string.punctuation.encode()
BYTES_AT_ONCE = 1 << 21

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def word_parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; one of ASCII letters with a tail of ASCII punctuation counts as two."""
    kinds = KINDS[data]
    starts, ends = word_bounds(data, KINDS > 0)
    letters, others = [np.append(0, np.cumsum(found, dtype=np.int32)) for found in (kinds == 1, kinds == 3)]
    cuts = starts + letters[ends] - letters[starts]
    tailed = (cuts > starts) & (cuts < ends) & (others[ends] == others[starts]) & (letters[cuts] == letters[ends])
    return np.sort(np.append(starts, cuts[tailed])), np.sort(np.append(ends, cuts[tailed]))


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers, with recent words kept.

    Only for byte-level tokenizers that ignore white space and letter case, never look across white
    space, and split letters from punctuation. A text's ids are then those of its words in order, and an
    ASCII word with a tail of punctuation has the ids of the word, then of the tail. Both go straight to
    the tokenizer's model, in lower case.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Known words by their sorted hashes: where each one's ids start in `known_ids`, and how many it has.
        self.hashes, self.first, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, "<u4")

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        simple = [KINDS[word[0]] < 3 and (word.isalpha() or not word.strip(PUNCTUATION)) for word in words]
        rest = [word.decode() for word, s in zip(words, simple, strict=True) if not s]
        encoded = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [[token.id for token in self.model.tokenize(word.lower().decode())] if s else next(encoded).ids
                for word, s in zip(words, simple, strict=True)]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = self._encode(words)
        counts = np.array([len(ids) for ids in found], dtype=np.int64)
        first = len(self.known_ids) + np.cumsum(counts) - counts
        self.known_ids = np.append(self.known_ids, np.fromiter(chain.from_iterable(found), "<u4", counts.sum()))
        hashes = np.append(self.hashes, hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.counts = hashes[order], np.append(self.first, first)[order], np.append(self.counts, counts)[order]

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        joined = b"\n".join(texts)
        data = np.frombuffer(joined, dtype=np.uint8)
        starts, ends = word_parts(data)
        hashes, sample, number = np.unique(TextHasher(data).ranges(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.hashes, self.first, self.counts, self.known_ids = self.hashes[:0], self.first[:0], self.counts[:0], self.known_ids[:0]
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        self._learn(hashes[new], [joined[a:b] for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)])
        word = np.searchsorted(self.hashes, hashes)[number]
        counts = self.counts[word]
        before = np.append(0, np.cumsum(counts))
        ids = self.known_ids[np.arange(before[-1]) + np.repeat(self.first[word] - before[:-1], counts)].tobytes()
        limits = np.cumsum([0, *[len(text) + 1 for text in texts]])
        bounds = (4 * before[np.searchsorted(starts, limits)]).tolist()
        return [ids[a:b] for a, b in pairwise(bounds)]

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text; texts are taken together up to BYTES_AT_ONCE."""
        found, first, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BYTES_AT_ONCE or i == len(texts) - 1:
                found += self._ids(texts[first : i + 1])
                first, size = i + 1, 0
        return found


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from one task to the next."""
    return WordTokenizer(definition)


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items per bin; each item goes to the first bin with room. No size exceeds the capacity."""
    leaves = 1
    while leaves < len(sizes):
        leaves *= 2
    free = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


Piece = tuple[int, int, int]  # document, start, length


def pack(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, and the pieces that are left over, less than one sequence."""
    whole, parts = [], []
    for document, start, length in pieces:
        while length >= capacity:
            whole.append([(document, start, capacity)])
            start, length = start + capacity, length - capacity
        if length:
            parts.append((document, start, length))
    packed = [[parts[i] for i in found] for found in first_fit_decreasing([p[2] for p in parts], capacity)]
    packed.sort(key=lambda sequence: -sum(p[2] for p in sequence))
    first = 0
    while first < len(packed):
        gap = capacity - sum(p[2] for p in packed[first])
        while gap and len(packed) > first + 1:
            document, start, length = packed[-1].pop()
            taken = min(gap, length)
            packed[first].append((document, start, taken))
            if taken < length:
                packed[-1].append((document, start + taken, length - taken))
            if not packed[-1]:
                packed.pop()
            gap -= taken
        if gap:
            return whole + packed[:first], packed[first]
        first += 1
    return whole + packed, []


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces cut into sequences whose lengths are different powers of two."""
    total, sequences, rest = sum(p[2] for p in pieces), [], list(pieces)[::-1]
    while total:
        room, sequence = 1 << (total.bit_length() - 1), []
        total -= room
        while room:
            document, start, length = rest.pop()
            taken = min(room, length)
            sequence.append((document, start, taken))
            if taken < length:
                rest.append((document, start + taken, length - taken))
            room -= taken
        sequences.append(sequence)
    return sequences


def pack_documents(df: DataFrame, tokenizer_path: str, text: str = "text", length: int = LENGTH,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of a document: where it stands in its document and in which packed sequence.

    A document's ids are those of its text, then `end_id`. A null text counts as empty, and so has one
    id. In place of `text`, each row has `start` and `length` (in ids), `ids` (binary, unsigned 32-bit
    little-endian), `doc_tokens`, `sequence_id` and `offset`. Every id is in exactly one piece. Repeated
    rows are documents of their own. Columns with the results' names are replaced.

    The tokenizer file must be one that `WordTokenizer` can serve.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    rows = nested(df, leave_out=text, text=F.coalesce(F.col(f"`{text}`"), F.lit("")))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(PIECES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(definition.value)
        sequence_id = TaskContext.get().partitionId() << 33
        held_rows, held_ids, held = [], [], []

        def output(sequences: list[list[Piece]], documents: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
            nonlocal sequence_id
            columns: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for document, start, size in sequence:
                    values = (document, start, size, ids[document][4 * start : 4 * (start + size)], len(ids[document]) // 4, sequence_id, offset)
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                    offset += size
                sequence_id += 1
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [documents.take(pa.array(columns[0], pa.int64())), *[pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True)]]
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        for batch in slices(batches, GROUP_ROWS):
            ids = held_ids + [found + end for found in tokenizer.ids(batch.column("text").cast(pa.binary()).to_pylist())]
            documents = pa.concat_arrays([*held_rows, batch.column("row")])
            new = [(i, 0, len(ids[i]) // 4) for i in range(len(held_ids), len(ids))]
            sequences, left = pack(held + new, length)
            yield output(sequences, documents, ids)
            kept = sorted({p[0] for p in left})
            held_rows, held_ids = [documents.take(pa.array(kept, pa.int64()))], [ids[i] for i in kept]
            held = [(kept.index(d), start, size) for d, start, size in left]
        if held:
            yield output(powers_of_two(held), held_rows[0], held_ids)

    result = rows.hint("rebalance").mapInArrow(run, schema)
    return unnested(result, **{name: F.col(name) for name in schema.names[1:]})


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens: each piece's place, length and checksum."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    packed = pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
