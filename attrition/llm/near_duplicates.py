"""Near-duplicate texts: SetSketch registers find candidates, full shingle sets confirm them.

1. Each text becomes its set of word shingles. Texts with equal sets are one node from here on.
2. A node's sketch has REGISTERS registers. Each is the smallest of the set's exponential hashes,
   truncated on a scale with base BASE: floor(1 - log(minimum) / log(BASE)). Registers of a union
   are the maxima of the registers, and equal registers grow likelier with similarity.
3. Nodes that agree on all registers of a band are candidates. Two sets as similar as the threshold
   0.8 miss all 30 bands of 5 registers in fewer than one case in 100,000.
4. Within a band's bucket, the joint likelihood of larger, smaller and equal registers estimates the
   similarity. Only pairs for which the threshold is practically impossible are left apart.
5. Candidates form clusters. Each cluster's full sets are compared, and links meet the threshold
   exactly. Only enough links to connect a cluster leave a task, never all pairs.

A cluster above CLUSTER_LIMIT nodes is first compared with one node of its own, its hub, row by row.
Most nodes are linked by that. The others are then compared with the whole cluster, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.bytehash import TextHasher, mix, word_bounds
from attrition.llm.components import connected_components
from attrition.llm.frames import nested, shared_folder, slices, stored, unnested
from attrition.sources.tables import read_table

WORDS = 5
PERCENT = 80
BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS
BASE = 1.001
CLUSTER_LIMIT = 4096

# Upper-case ASCII letters become lower-case; ASCII white space separates words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_FACTORS = np.random.default_rng(77).integers(1, 2**31, size=REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a shorter text is one shingle."""
    data = LOWER[np.frombuffer(text, dtype=np.uint8)]
    starts, ends = word_bounds(data, NOT_SPACE)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    hashes = TextHasher(data).ranges(starts, ends)
    size = min(words, len(hashes))
    rolled = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        rolled = mix(rolled + hashes[k : k + len(rolled)])
    return np.unique(rolled)


def sketch(elements: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set that is not empty."""
    low = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    halves = (elements >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(halves), 2048):
        np.minimum(low, (halves[part : part + 2048, None] * _FACTORS).min(axis=0), out=low)
    minima = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 65535).astype(np.uint16)


def sketch_texts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        nodes, sizes, registers, bands = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_buffer() if text.is_valid else b"", words)
            sizes.append(len(found))
            if not len(found):
                nodes.append(None), registers.append(None), bands.append(None)
                continue
            # Two sums of independently mixed elements name the set.
            names = np.array([mix(found).sum(), mix(found ^ np.uint64(0x5DEECE66D)).sum()], dtype=np.uint64)
            nodes.append(names.tobytes())
            own = sketch(found)
            registers.append(own.tobytes())
            key = np.arange(BANDS, dtype=np.uint64)
            for column in own.reshape(BANDS, ROWS).T:
                key = mix(key + column)
            bands.append(key.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text_key"), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["row", "text_key", "node", "size", "registers", "bands"])


def may_reach(own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sizes, and the joint likelihood of one sketch with each other, allow a similarity of `percent`."""
    threshold = percent / 100
    share = size / (size + sizes)
    above, below = (own > others).sum(axis=1), (own < others).sum(axis=1)
    equal = REGISTERS - above - below
    step = (BASE - 1) / BASE

    def likelihood(similarity):
        more = -np.log1p(-step * np.maximum(share - (1 - share) * similarity, 1e-9)) / np.log(BASE)
        less = -np.log1p(-step * np.maximum(1 - share - share * similarity, 1e-9)) / np.log(BASE)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-9))

    # The likeliest similarity has a closed form for a BASE near 1.
    a = share * (1 - share) * REGISTERS
    b = share**2 * (equal + below) + (1 - share) ** 2 * (equal + above)
    best = (b - np.sqrt(np.maximum(b * b - 4 * a * equal * share * (1 - share), 0))) / (2 * a)
    most = np.minimum(share / (1 - share), (1 - share) / share)
    best = np.clip(best, 0, most)
    # Whole numbers, as a set that holds `percent` of the other can meet the threshold exactly.
    fits = 100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)
    return fits & ((best >= threshold) | (likelihood(best) - likelihood(threshold) <= 10))


def stars(count: int, linked) -> np.ndarray:
    """For each of `count` items the first item of its component, where linked(i, rest) tests i with the rest."""
    root = np.arange(count)
    rest = np.arange(count)
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            near = linked(queue.pop(), rest)
            root[rest[near]] = first
            queue.extend(rest[near])
            rest = rest[~near]
    return root


def by_key(frames: Iterator[pd.DataFrame], key: str, limit: int | None = None) -> Iterator[pd.DataFrame]:
    """Frames sorted by a key, dealt again as one frame per key, or several of `limit` rows or more."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        bounds = np.flatnonzero(frame[key].to_numpy()[1:] != frame[key].to_numpy()[:-1]) + 1
        for a, b in zip([0, *bounds], [*bounds, len(frame)], strict=True):
            part = frame.iloc[a:b]
            if held and len(part) and (held[0][key].iloc[0] != part[key].iloc[0] or limit and sum(map(len, held)) >= limit):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            if len(part):
                held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def likely_links(frames: Iterator[pd.DataFrame], percent: int, limit: int) -> Iterator[pd.DataFrame]:
    """Joins the nodes of each bucket whose estimated similarity allows a link, star by star.

    A bucket above the limit arrives in several parts. They keep one common first node, and all their
    nodes are joined with it, which keeps every possible link inside one cluster.
    """
    last, first = None, None
    for bucket in by_key(frames, "band", limit):
        nodes, band = bucket["node"].to_numpy(), bucket["band"].iloc[0]
        if band == last or len(bucket) >= limit:
            first = first if band == last else nodes[0]
            yield pd.DataFrame({"a": nodes, "b": [first] * len(nodes)})
        elif len(bucket) > 1:
            registers = np.frombuffer(b"".join(bucket["registers"]), dtype=np.uint16).reshape(-1, REGISTERS)
            sizes = bucket["size"].to_numpy()
            root = stars(len(nodes), lambda i, rest, r=registers, s=sizes: may_reach(r[i], r[rest], s[i], s[rest], percent))
            joined = root != np.arange(len(nodes))
            yield pd.DataFrame({"a": nodes[joined], "b": nodes[root[joined]]})
            first = nodes[0]
        last = band


def similar_sets(sets: list[np.ndarray], percent: int):
    """A test of one set with others: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), dtype=bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = ids[first[i] : first[i] + sizes[i]]
        near = np.zeros(len(rest), dtype=bool)
        fits = (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])).nonzero()[0]
        if len(fits):
            marked[own] = True
            chosen, lengths = rest[fits], sizes[rest[fits]]
            begin = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(first[chosen] - begin, lengths)
            shared = np.add.reduceat(marked[ids[at]].astype(np.int64), begin)
            near[fits] = 100 * shared >= percent * (lengths + sizes[i] - shared)
            marked[own] = False
        return near

    return linked


def confirmed_links(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The links that connect each cluster, or the open rows of a block with the block's other rows."""
    for cluster in by_key(frames, "cluster"):
        nodes = cluster["node"].to_numpy()
        linked = similar_sets([np.frombuffer(s, dtype=np.uint64) for s in cluster["elements"]], percent)
        open_rows = np.flatnonzero(cluster["open"].to_numpy())
        if len(open_rows) == len(nodes):
            root = stars(len(nodes), linked)
            joined = np.flatnonzero(root != np.arange(len(nodes)))
            yield pd.DataFrame({"a": nodes[joined], "b": nodes[root[joined]]})
        else:
            rest = np.arange(len(nodes))
            for i in open_rows:
                near = nodes[rest[linked(i, rest)]]
                yield pd.DataFrame({"a": near, "b": [nodes[i]] * len(near)})


def shingle_sets(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        elements = [shingles((t or "").encode(), words).tobytes() for t in frame["text"]]
        yield frame.drop(columns="text").assign(elements=elements)


def hub_links(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        near = []
        for own, hub in zip(frame["elements"], frame["hub_elements"], strict=True):
            a, b = np.frombuffer(own, dtype=np.uint64), np.frombuffer(hub, dtype=np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            near.append(100 * shared >= percent * (len(a) + len(b) - shared))
        yield frame[["cluster", "node", "hub"]].assign(near=near)


def cluster_links(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """Confirmed links (a, b) within the clusters of `sets` (cluster, node, elements)."""
    sizes = sets.groupBy("cluster").agg(F.count("*").alias("n"), F.min("node").alias("hub"))
    large = sizes.filter(F.col("n") > limit)
    check = lambda blocks: blocks.repartition("cluster").sortWithinPartitions("cluster").mapInPandas(
        lambda f: confirmed_links(f, percent), "a binary, b binary")
    links = check(sets.join(large, "cluster", "left_anti").withColumn("open", F.lit(True)))
    if large.isEmpty():
        return links
    hubs = sets.join(large.select("hub", "n"), F.col("node") == F.col("hub")).select(
        "cluster", "hub", "n", F.col("elements").alias("hub_elements"))
    members = sets.join(hubs.drop("n"), "cluster").mapInPandas(
        lambda f: hub_links(f, percent), "cluster binary, node binary, hub binary, near boolean")
    # Open nodes, not linked with their hub, meet every block of their cluster in blocks of their own.
    opened = members.filter("not near").select("node")
    blocks = F.ceil(F.col("n") / (limit // 2)).cast("int")
    whole = sets.join(large.select("cluster", "n"), "cluster").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = whole.withColumn("own", own)
    left = rows.join(opened, "node").withColumn("other", every).select("cluster", "own", "other", "node", "elements", F.lit(True).alias("open"))
    wanted = left.select("cluster", "own").distinct()
    right = rows.withColumnRenamed("own", "other").join(wanted, "cluster").select(
        "cluster", "own", "other", "node", "elements", F.lit(False).alias("open"))
    paired = left.unionByName(right).withColumn("cluster", F.encode(F.concat_ws("/", F.hex("cluster"), "own", "other"), "UTF-8"))
    return links.unionByName(members.filter("near").select(F.col("node").alias("a"), F.col("hub").alias("b"))).unionByName(
        check(paired.select("cluster", "node", "elements", "open")))


def near_duplicate_groups(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS,
                          percent: int = PERCENT, limit: int = CLUSTER_LIMIT) -> DataFrame:
    """All rows of `df` with the group of near-duplicate texts that each belongs to.

    Two texts are linked when 100 * |shared shingles| >= percent * |all shingles|, for shingles of
    `words` words in lower case; a shorter text is one shingle. Adds `n_shingles` (long), `component_id`
    (the smallest `key` reachable over links, itself included) and `kept` (whether `key` is that one).

    A null, empty or blank text has no shingles and is linked with nothing. Repeated rows are linked
    like any other equal texts. Null keys sort after all others: such a row is kept only where its
    group has no other key, and its `component_id` is then null. Columns with the results' names are
    replaced. The banding is sized for thresholds of 80 percent or more.
    """
    folder = shared_folder(df.sparkSession)
    texts = df.select(F.col(f"`{key}`").alias("row"), F.col(f"`{text}`").alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    key_type = df.schema[key].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        lambda b: sketch_texts(b, words),
        f"row {key_type}, text_key binary, node binary, size long, registers binary, bands array<long>"), folder, "sketches")

    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.min("row").alias("key"), F.min(F.struct("text_key", "size", "registers", "bands")).alias("s"))
    nodes = stored(nodes.select("node", "key", "s.*"), folder, "nodes")
    bands = nodes.select(F.explode("bands").alias("band"), "node")
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a != b").select("band")
    buckets = bands.join(shared, "band").join(nodes.select("node", "size", "registers"), "node")
    likely = buckets.repartition("band").sortWithinPartitions("band").mapInPandas(
        lambda f: likely_links(f, percent, limit), "a binary, b binary")
    clusters = connected_components(likely)
    roots = clusters.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct()
    members = clusters.select("node", F.col("root").alias("cluster")).unionByName(roots)
    wanted = members.join(nodes.select("node", "text_key"), "node")
    sets = texts.select("text_key", "text").join(wanted, "text_key").dropDuplicates(["node"]).select("cluster", "node", "text")
    sets = stored(sets.mapInPandas(lambda f: shingle_sets(f, words), "cluster binary, node binary, elements binary"), folder, "sets")

    groups = connected_components(cluster_links(sets, percent, limit))
    rooted = nodes.select("node", "key").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    keys = stored(rooted.join(smallest, "root").select("node", "component_id"), folder, "groups")
    return _with_groups(df, text, key, words, sketches, keys)


def _with_groups(df, text, key, words, sketches, keys):
    """Joins the groups with the rows by the text's digest; rows without shingles are their own group."""
    by_text = sketches.groupBy("text_key").agg(F.first("node").alias("node"), F.first("size").alias("size"))
    by_text = by_text.join(keys, "node", "left").select("text_key", "size", "component_id")
    rows = nested(df, key=F.col(f"`{key}`"), text_key=F.unhex(F.md5(F.coalesce(F.col(f"`{text}`"), F.lit("")))))
    rows = rows.join(by_text.filter("text_key is not null"), "text_key", "left")
    size = F.coalesce("size", F.lit(0).cast("long"))
    component = F.when(size == 0, F.col("key")).otherwise(F.col("component_id"))
    return unnested(rows, n_shingles=size, component_id=component, kept=F.col("key").eqNullSafe(component))


def keep_one_per_group(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of `df` without near duplicates: of each group the row with the smallest key.

    Where keys repeat or are null, the text's digest decides, and of equal rows one stays. Texts without
    words are no duplicates of each other unless their keys are equal too.
    """
    order = F.struct(F.col(f"`{key}`").isNull().alias("missing"), F.col(f"`{key}`").alias("key"), F.md5(text).alias("digest"))
    rows = nested(df, text=F.col(f"`{text}`"), order=order)
    kept = near_duplicate_groups(rows, key="order").filter("kept").dropDuplicates(["order"])
    return unnested(kept)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the group of texts that share 80 % of their four-word shingles, and whether it is kept."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(documents, words=4).select("doc_id", "n_shingles", "component_id", "kept")
