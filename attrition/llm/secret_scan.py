"""Finds secrets in texts: passwords and keys by their form, other random strings by their token count.

A byte-pair vocabulary knows what written language and code look like, and cuts them into long pieces.
It has no long pieces for random characters. A long run of key characters that gives few characters per
token is therefore random. Runs that are random for a harmless reason are left out first: digests of a
known length, UUIDs and plain numbers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Forms of secrets: pattern, the group that holds the secret, and its smallest length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
KINDS = (*FORMS, RANDOM)

# Random letters and digits give some 1.3 characters per token, words 2 and more.
MAX_CHARACTERS_PER_TOKEN = 1.7
CANDIDATE = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{20,}+(?!\w)")

# Hexadecimal digests from MD5 to SHA-512 by length, UUIDs, and numbers with their separators.
HARMLESS = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)", re.IGNORECASE)

SPANS = "array<struct<kind: string, start: int, end: int>>"


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file of base64 strings and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class SecretFinder:
    def __init__(self, ranks: dict[bytes, int], max_characters_per_token: float):
        from tiktoken import Encoding

        self.encoding = Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.limit = max_characters_per_token

    def is_random(self, run: str) -> bool:
        return not HARMLESS.fullmatch(run) and len(run) <= self.limit * len(self.encoding.encode_ordinary(run))

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end of each secret, by start and then in the order of KINDS."""
        found = [(match.start(), order, match.end()) for order, (pattern, group, size) in enumerate(FORMS.values())
                 for match in pattern.finditer(text) if len(match[group]) >= size]
        known = sorted((start, end) for start, _, end in found)
        at = 0
        for match in CANDIDATE.finditer(text):
            while at < len(known) and known[at][1] <= match.start():
                at += 1
            if (at == len(known) or known[at][0] >= match.end()) and self.is_random(match[0]):
                found.append((match.start(), len(FORMS), match.end()))
        return [(KINDS[order], start, end) for start, order, end in sorted(found)]


def find_secrets(df: DataFrame, vocabulary_path: str, text: str = "text",
                 max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN) -> DataFrame:
    """All rows and columns of `df`, with the secrets in `text`.

    Adds `secrets`: an array of kind (`assign`, `access`, `hex` or `random`), start and end, in characters,
    the end exclusive. Matches of one form don't overlap each other; those of two forms may. Random strings
    are only listed where no form matches. A null or empty text has none, and repeated rows get equal
    results. A column named `secrets` is replaced.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf(SPANS)
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = SecretFinder(ranks.value, max_characters_per_token)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in texts:
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in finder.find(t.as_py() or "")] for t in batch], kind)

    return df.withColumn("secrets", spans(F.col(f"`{text}`")))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many secrets of each form it holds, and where all of them stand."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"), path)

    def count_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *[count_of(kind) for kind in FORMS], F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count_of(RANDOM))
