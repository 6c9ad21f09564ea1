"""Near-duplicate embeddings: all pairs within a cosine threshold, found by cover trees.

Vectors are compared on the unit sphere, where a cosine is a distance. Equal vectors of a label are one
node with a weight. Each label is divided into cells around pivots, and a vector visits the other cells
whose border it is near enough to. Two cells that lie within reach of each other as a whole are counted by
their weights and never visited, so that a dense group costs no more than its cells.

A task builds a cover tree of its cell: nested levels of centres with halving radii. Two trees are
walked together, level by level. A pair of nodes is dropped when its centres are farther apart than both
covering radii and the threshold allow. The points of the pairs left at the last level are compared by matrix
products, which gives the exact result. Points that lie apart from all centres share a node, as single nodes
could not be dropped sooner than they are compared.

Of two cells only one receives visitors from the other, and counts the links of both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.frames import nested, shared_folder, stored, unnested
from attrition.llm.near_duplicates import by_key
from attrition.sources.tables import read_table

COSINE = 0.93
CELL_ROWS = 10_000
RADII = (1.0, 0.5, 0.25, 0.125)
# Nodes up to this size are not divided, and this many rows of a larger one are tried as centres.
LEAF_ROWS, CENTRES = 256, 64
PAIRS_AT_ONCE = 2_000_000
# Far below any distance that matters, and above the rounding errors of distances. Those are largest between
# nearly equal vectors: a cosine is off by some 1e-15, and a distance, as its root, by some 1e-7.
MARGIN = 1e-6


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    values = np.array(vectors.tolist(), dtype=np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def divided(points: np.ndarray, rows: np.ndarray, radius: float) -> list[np.ndarray]:
    """Rows in groups within `radius` of a centre, the centre first, and last the rows that lie apart.

    Groups too small for a matrix product of their own stay with the rows that lie apart.
    """
    centres: list[int] = []
    among = points[rows[:CENTRES]] @ points[rows[:CENTRES]].T
    for i in range(len(among)):
        if not centres or among[i, centres].max() < 1 - radius**2 / 2:
            centres.append(i)
    products = points[rows] @ points[rows[centres]].T
    owner = np.where(products.max(axis=1) >= 1 - radius**2 / 2, products.argmax(axis=1), -1)
    owner[centres] = np.arange(len(centres))
    sizes = np.bincount(owner[owner >= 0], minlength=len(centres))
    owner[(owner >= 0) & (sizes[owner] < LEAF_ROWS // 4)] = -1
    groups = [np.concatenate([[c], np.setdiff1d(np.flatnonzero(owner == i), [c])]) for i, c in enumerate(centres)
              if owner[c] == i]
    return [rows[g] for g in (*groups, np.flatnonzero(owner == -1)) if len(g)]


class CoverTree:
    """Levels of nodes (first, last) over points in tree order, with their radii; a node's centre is its first point."""

    def __init__(self, points: np.ndarray):
        nodes = [np.arange(len(points))]
        self.levels: list[np.ndarray] = []
        for radius in RADII:
            nodes = [part for rows in nodes for part in (divided(points, rows, radius) if len(rows) > LEAF_ROWS else [rows])]
            ends = np.cumsum([len(rows) for rows in nodes])
            self.levels.append(np.stack([np.concatenate([[0], ends[:-1]]), ends], axis=1))
        self.order = np.concatenate(nodes)
        self.points = points[self.order]
        self.radii = [np.array([np.sqrt(max(0, 2 - 2 * (self.points[a:b] @ self.points[a]).min())) for a, b in level])
                      for level in self.levels]
        self.children = [np.searchsorted(below[:, 0], level) for level, below in zip(self.levels, self.levels[1:], strict=False)]


def node_pairs(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points, as positions in tree order, whose cosine reaches the threshold."""
    reach = np.sqrt(2 - 2 * cosine) + MARGIN
    left, right = np.indices((len(a.levels[0]), len(b.levels[0]))).reshape(2, -1)
    for level in range(len(RADII)):
        products = np.einsum("ij,ij->i", a.points[a.levels[level][left, 0]], b.points[b.levels[level][right, 0]])
        near = np.sqrt(np.maximum(0, 2 - 2 * products)) <= a.radii[level][left] + b.radii[level][right] + reach
        left, right = left[near], right[near]
        if level == len(RADII) - 1:
            break
        one, other = a.children[level][left], b.children[level][right]
        high = other[:, 1] - other[:, 0]
        counts = (one[:, 1] - one[:, 0]) * high
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        by = np.repeat(high, counts)
        left, right = np.repeat(one[:, 0], counts) + step // by, np.repeat(other[:, 0], counts) + step % by
    for (first, last), (start, end) in zip(a.levels[-1][left], b.levels[-1][right], strict=True):
        rows = max(1, PAIRS_AT_ONCE // (end - start))
        for at in range(first, last, rows):
            one, other = np.nonzero(a.points[at : min(at + rows, last)] @ b.points[start:end].T >= cosine)
            yield one + at, other + start


def nearest_pivot(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        cells, distances = np.zeros(len(frame), dtype=np.int32), np.zeros(len(frame))
        for _, rows in frame.reset_index(drop=True).groupby("key"):
            pivots = unit_vectors(pd.Series(list(rows["pivots"].iloc[0])))
            products = unit_vectors(rows["vector"]) @ pivots.T
            cells[rows.index] = products.argmax(axis=1)
            distances[rows.index] = np.sqrt(np.maximum(0, 2 - 2 * products.max(axis=1)))
        yield frame.drop(columns="pivots").assign(cell=cells, distance=distances)


def visits(frames: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Each row in its home cell, and as a visitor in every other cell that may hold a link."""
    reach = np.sqrt(2 - 2 * cosine)
    for frame in frames:
        for _, rows in frame.groupby("key"):
            numbers, radii, weights, names, pivots = zip(*[tuple(c.values()) if isinstance(c, dict) else c for c in rows["cells"].iloc[0]], strict=True)
            centres, radii, weights = unit_vectors(pd.Series(pivots)), np.array(radii), np.array(weights)
            home = np.searchsorted(numbers, rows["cell"])
            distance = np.sqrt(np.maximum(0, 2 - 2 * unit_vectors(rows["vector"]) @ centres.T))
            own = distance[np.arange(len(rows)), home]
            between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
            # How far a row is from the border with each cell, and from the cell's farthest vector.
            near = distance**2 - own[:, None] ** 2 <= 2 * (between + MARGIN) * (reach + MARGIN)
            near &= distance <= radii + reach + MARGIN
            near[np.arange(len(rows)), home] = False
            inside = near & (between + radii[home][:, None] + radii <= reach - MARGIN)
            # Each two cells meet once: in the higher one if their numbers add up to an even number, else in the lower.
            to, own_cell = np.array(numbers), rows["cell"].to_numpy()[:, None]
            row, cell = np.nonzero(near & ~inside & ((to > own_cell) == ((to + own_cell) % 2 == 0)))
            counted = inside @ weights
            kept = rows[["key", "node", "vector", "weight"]]
            yield kept.assign(cell=rows["cell"], visitor=False, counted=counted, link=None)
            yield kept.iloc[row].assign(cell=np.array(numbers)[cell], visitor=True, counted=0, link=None)
            row, cell = np.nonzero(inside)
            yield kept.iloc[row].assign(cell=-1, visitor=True, counted=0, link=np.array(names, dtype=object)[cell])


def cell_links(frames: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Per row the weight of its links in the cell, and links that connect what is connected in the cell."""
    place, homes = None, []

    def counts(home):
        return pd.DataFrame({"a": home["nodes"], "b": home["nodes"], "n_links": home["counts"]})

    for chunk in by_key(frames, "place", 2 * CELL_ROWS):
        if place != chunk["place"].iloc[0]:
            yield from map(counts, homes)
            place, homes = chunk["place"].iloc[0], []
        for visitor, rows in chunk.groupby("visitor"):
            tree = CoverTree(unit_vectors(rows["vector"]))
            new = {"tree": tree, "nodes": rows["node"].to_numpy()[tree.order], "weights": rows["weight"].to_numpy()[tree.order],
                   "counts": (rows["counted"] + (0 if visitor else rows["weight"] - 1)).to_numpy()[tree.order]}
            if not visitor:
                homes.append(new)
            for home in homes:
                # The first link seen of each row joins it; later links of joined rows only matter between groups.
                root = np.arange(len(home["nodes"]) + len(new["nodes"]))
                shift = 0 if home is new else len(home["nodes"])
                for left, right in node_pairs(home["tree"], tree, cosine):
                    if home is new:
                        left, right = left[left != right], right[left != right]
                    home["counts"] += np.bincount(left, new["weights"][right], len(home["nodes"])).astype(np.int64)
                    if home is not new:
                        new["counts"] += np.bincount(right, home["weights"][left], len(new["nodes"])).astype(np.int64)
                    root = joined(root, left, right + shift)
                names = home["nodes"] if home is new else np.concatenate([home["nodes"], new["nodes"]])
                moved = np.flatnonzero(root[: len(names)] != np.arange(len(names)))
                yield pd.DataFrame({"a": names[moved], "b": names[root[moved]], "n_links": 0})
            if visitor:
                yield counts(new)
    yield from map(counts, homes)


def joined(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Roots after joining the given pairs; a root is the smallest position of its group."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def link_embeddings(df: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                    cosine: float = COSINE) -> DataFrame:
    """All rows and columns of `df`, with how many other rows of the same label are near duplicates.

    Adds `n_links` (long, other rows with a cosine of at least `cosine`), `component_id` (the smallest
    `key` reachable over links, itself included) and `kept` (whether `key` is that one). Rows with a null
    label, and vectors that are null, empty, zero or hold a null or non-finite number, are linked with
    nothing. Vectors of different lengths are never linked. Repeated rows are linked with each other.
    Null keys sort after all others. Columns with the results' names are replaced.
    """
    folder = shared_folder(df.sparkSession)
    values = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(values, lambda x: x != 0) & F.col(f"`{label}`").isNotNull(), F.lit(False))
    group = F.concat_ws("/", F.size(values), F.col(f"`{label}`").cast("string"))
    name = F.when(usable, F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(s), group, values)), 16, "0") for s in (1, 2)]))
    nodes = df.select(name.alias("node"), group.alias("key"), values.alias("vector"), F.col(f"`{key}`").alias("id")).filter("node is not null")
    nodes = nodes.groupBy("node", "key").agg(F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("id").alias("id"))
    nodes = stored(nodes, folder, "nodes")

    # One row in CELL_ROWS is a pivot, and each label's first row in any case.
    drawn = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(CELL_ROWS)) == 0).select("key", "node", "vector")
    first = nodes.groupBy("key").agg(F.min(F.struct("node", "vector")).alias("p")).select("key", "p.*")
    pivots = drawn.unionByName(first).dropDuplicates(["node"])
    pivots = pivots.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("node", "vector"))).alias("p"))
    pivots = stored(pivots, folder, "pivots")
    columns = "node string, key string, vector array<double>, weight long"
    homes = nodes.select("node", "key", "vector", "weight").join(pivots.select("key", F.col("p.vector").alias("pivots")), "key")
    homes = stored(homes.select("node", "key", "vector", "weight", "pivots").mapInPandas(
        nearest_pivot, f"{columns}, cell int, distance double"), folder, "homes")
    # A cell is named by a node in it; its pivot can lie in the cell of another pivot that is nearly equal.
    cells = homes.groupBy("key", "cell").agg(F.max("distance").alias("radius"), F.sum("weight").alias("weight"), F.min("node").alias("name"))
    cells = cells.join(pivots, "key").select("key", F.struct(
        "cell", "radius", "weight", "name", F.col("p")[F.col("cell")]["vector"].alias("pivot")).alias("c"))
    cells = cells.groupBy("key").agg(F.array_sort(F.collect_list("c")).alias("cells"))
    placed = stored(homes.join(cells, "key").mapInPandas(
        lambda f: visits(f, cosine), f"key string, {columns.replace('key string, ', '')}, cell int, visitor boolean, counted long, link string"), folder, "placed")

    work = placed.filter("link is null").select(F.concat_ws("/", "key", "cell").alias("place"), "visitor", "node", "vector", "weight", "counted")
    # A given number of partitions keeps Spark from joining cells that are small but take long.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(work.repartition(parts, "place").sortWithinPartitions("place", "visitor").mapInPandas(
        lambda f: cell_links(f, cosine), "a string, b string, n_links long"), folder, "links")
    links = found.filter("a != b").select("a", "b").unionByName(
        placed.filter("link is not null").select(F.col("node").alias("a"), F.col("link").alias("b")))
    groups = connected_components(links)
    counts = found.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    rooted = nodes.select("node", "id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component"))
    result = rooted.join(smallest, "root").join(counts, "node").select("node", "n_links", "component")
    rows = nested(df, key=F.col(f"`{key}`"), node=name).join(result, "node", "left")
    component = F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("component"))
    return unnested(rows, n_links=F.coalesce("n_links", F.lit(0).cast("long")), component_id=component,
                    kept=F.col("key").eqNullSafe(component))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vector, its number of near duplicates with the same label, its group and whether it is kept."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    return link_embeddings(vectors).select("vec_id", "n_links", "component_id", "kept")
