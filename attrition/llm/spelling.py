"""Groups the spellings of a word: each rare spelling points to a much more frequent one that is one edit away.

Two words are near if one inserted, deleted or replaced character makes them equal. All near pairs are found
by composing three automata: the acceptor of the vocabulary, a transducer that makes exactly one edit, and
the acceptor again.

1. One edit leaves the first or the second half of a word as it is. Words are grouped by such a shared part,
   together with the length of the pair's shorter word. Of each group, only the rest of the words is searched.
   A group with too many words is halved again, until too little of the words is left to differ in many ways.
2. Each task builds one minimised acceptor for the rests in its groups. Every group has an initial state of its own.
3. Before the edit, both sides have read the same characters and are in the same state. After the edit, they
   must accept the same characters from two different states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.frames import shared_folder, stored
from attrition.operators.common import broadcast_if_small

MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5

GROUP_WORDS = 20_000
ACCEPTOR_STATES = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """The runs of Latin letters in `text`, one row each, as `word` in place of `text`; only A-Z are lower-cased."""
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(r"[A-Za-zÀ-ÿ]+"), 0)
    others = [F.col(f"`{name}`") for name in df.columns if name not in (text, "word")]
    # Words of ASCII letters take the fast way; `lower` would change other capitals too.
    ascii_only = F.length("word") == F.octet_length("word")
    word = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return df.select(*others, F.explode(runs).alias("word")).withColumn("word", word)


class Acceptor:
    """Minimised acceptor of several groups of strings, with an initial state for each group.

    A state is its arcs (a dictionary of characters and states) and whether a string ends there. States that
    accept the same endings are one state, whatever group they belong to.
    """

    def __init__(self) -> None:
        self.states: list[tuple[dict[str, int], bool]] = []
        self.known: dict[tuple, int] = {}

    def _state(self, arcs: dict[str, int], ends: bool) -> int:
        key = (ends, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append((arcs, ends))
        return self.known[key]

    def add(self, strings: Iterable[str]) -> int:
        """Adds sorted strings as one group, and returns its initial state."""
        open_arcs: list[dict[str, int]] = [{}]
        open_ends = [False]
        before = ""

        def close(depth: int) -> None:
            while len(open_arcs) > depth + 1:
                state = self._state(open_arcs.pop(), open_ends.pop())
                open_arcs[-1][before[len(open_arcs) - 1]] = state

        for string in strings:
            shared = next((i for i, (a, b) in enumerate(zip(before, string, strict=False)) if a != b), min(len(before), len(string)))
            close(shared)
            for _ in string[shared:]:
                open_arcs.append({})
                open_ends.append(False)
            open_ends[-1] = True
            before = string
        close(0)
        return self._state(open_arcs[0], open_ends[0])

    def common_endings(self, one: int, other: int, barred: str = "") -> Iterator[str]:
        """Strings accepted from both states that don't begin with `barred`."""
        ahead = [(one, other, "")]
        while ahead:
            one, other, ending = ahead.pop()
            (arcs, ends), (other_arcs, other_ends) = self.states[one], self.states[other]
            if ends and other_ends:
                yield ending
            ahead += [(arcs[c], other_arcs[c], ending + c) for c in arcs if c in other_arcs and (ending or c != barred)]

    def near_pairs(self, initial: int) -> Iterator[tuple[str, str]]:
        """Pairs of a group's strings that differ by one edit; the longer of two lengths comes first."""
        read: list[str] = []
        ahead = [(initial, 0, "")]
        while ahead:
            state, depth, letter = ahead.pop()
            read[max(0, depth - 1):] = [letter]
            arcs = list(self.states[state][0].items())
            for i, (c, after) in enumerate(arcs):
                # Of equal neighbours, the last counts as the inserted one.
                for ending in self.common_endings(after, state, barred=c):
                    yield "".join([*read, c, ending]), "".join([*read, ending])
                for d, after_other in arcs[i + 1 :]:
                    for ending in self.common_endings(after, after_other):
                        yield "".join([*read, c, ending]), "".join([*read, d, ending])
                ahead.append((after, depth + 1, c))


def rest_of(word: Column) -> Column:
    """The part of a word between the `head` and `tail` characters that its group shares."""
    return F.substring(word, F.col("head") + 1, F.length(word) - F.col("head") - F.col("tail"))


def halved(rows: DataFrame) -> DataFrame:
    """Each row twice: half of what its group left open is now shared, the first or the second half."""
    rest = F.col("size") - F.col("head") - F.col("tail")
    half = F.floor(rest / 2).cast("int")
    parts = F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail")),
                    F.struct(F.col("head"), (F.col("tail") + rest - half).alias("tail")))
    rows = rows.select("word", "n", "size", F.explode(parts).alias("part")).select("word", "n", "size", "part.*")
    shared = [F.substring("word", F.lit(1), F.col("head")), F.substring("word", F.length("word") - F.col("tail") + 1, F.col("tail"))]
    return rows.withColumn("shared", F.concat_ws(":", "size", "head", "tail", *shared))


def words_with_shared_parts(words: DataFrame, group_words: int, folder: str) -> DataFrame:
    """Rows of `words` (word, n) for each group in which near words may be, with `shared` naming the group."""
    length = F.length("word")
    # A pair's shorter word has the word's own length, or one character less.
    sizes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.lit(0).alias("head"), F.lit(0).alias("tail"))
    rows, small = halved(sizes), []
    while True:
        large = rows.filter("size - head - tail > 1").groupBy("shared").count().filter(F.col("count") > group_words).select("shared")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, small, rows)
        large = broadcast_if_small(large)
        small.append(rows.join(large, "shared", "left_anti").select(*rows.columns))
        rows = stored(halved(rows.join(large, "shared", "left_semi")), folder, f"halved-{len(small)}")


def find_near_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words in both directions, from rows sorted by group and rest."""

    def rows() -> Iterator[tuple]:
        for frame in frames:
            yield from frame[["shared", "rest", "word", "n", "size"]].itertuples(index=False, name=None)

    acceptor, found = Acceptor(), []
    for _, group in groupby(rows(), key=lambda row: row[0]):
        members = {rest: (word, n) for _, rest, word, n, size in group}
        if len(members) > 1:
            for pair in acceptor.near_pairs(acceptor.add(members)):
                (one, n), (other, m) = [members[rest] for rest in pair]
                found += [(one, other, m), (other, one, n)]
        if len(acceptor.states) > ACCEPTOR_STATES or len(found) > ACCEPTOR_STATES:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])
            acceptor, found = Acceptor(), []
    yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(words: DataFrame, folder: str, group_words: int = GROUP_WORDS) -> DataFrame:
    """All pairs of different words one edit apart, each in both directions: word, near, near_n.

    `words` has distinct words with their counts: word, n. Groups that had to be halved again are kept in `folder`.
    """
    rows = words_with_shared_parts(words, group_words, folder).withColumn("rest", rest_of(F.col("word")))
    dealt = rows.repartition("shared").sortWithinPartitions("shared", "rest")
    return dealt.mapInPandas(find_near_pairs, "word string, near string, near_n long").distinct()


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """`word`, `root` for the words in `forms` (word, form): the last word that the forms lead to.

    Each round doubles the steps taken. A form is several times as frequent as its word, so the steps are few.
    """
    roots, rounds = stored(forms.select("word", F.col("form").alias("root")), folder, "roots-0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        rounds += 1
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), folder, f"roots-{rounds}")


def group_spellings(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = RATIO,
                    group_words: int = GROUP_WORDS) -> DataFrame:
    """One row per word of at least `min_length` characters that occurs at least `min_count` times.

    `occurrences` has one row per occurrence, in the column `word`; nulls and other columns are ignored.
    The result has

    - `word` and `n`, its occurrences,
    - `n_near`: words one edit away,
    - `form` and `form_n`: the most frequent of them, if at least `ratio` times as frequent as the word; of
      equally frequent ones the first in code point order; else null,
    - `root`: the word that following the forms leads to; the word itself if it has no form.

    The ratio must exceed 1, so that forms never lead back to a word.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    folder = shared_folder(occurrences.sparkSession)
    counts = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counts.filter(F.col("n") >= min_count), folder, "words")
    best = near_words(words, folder, group_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), folder, "found")
    roots = last_forms(found.filter("form is not null"), folder)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
