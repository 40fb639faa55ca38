"""Hard negatives for contrastive training, searched with cover trees.

An anchor's positives are the vectors of its own label with the highest inner products. A hard
negative has another label and scores nearly as high as a positive: within a window below it, so
that rows that may be mislabelled are left out.

Vectors are dealt to shards, and each shard is arranged as a cover tree. One more coordinate gives all
vectors of a shard the same length. Then a large inner product means a short distance,
and the covering radius of a node bounds the inner products of everything below it. A search
goes on at the most promising node and skips nodes that lie outside every open window.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.llm.columns import saved

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
# Covering radii shrink by this factor from level to level, down to nodes of a few rows.
SHRINK = 1.3
LEAF_ROWS = 32
NODES = "array<struct<size:int,radius:double>>"
TREE = f"shard long, place int, id long, label long, vector array<double>, nodes {NODES}"


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, list[list[tuple[int, float]]]]:
    """Arrange the rows of ``points`` as a cover tree.

    Returns the order of the rows and, for each row in it, the nodes whose centre it is, outermost
    first: the number of rows in the node, which follow the centre, and the largest distance
    from it. Children lie within the parent's radius divided by ``SHRINK`` of their centre,
    and centres of one parent are farther apart than that. The first child has its parent's centre.
    """
    order, nodes = [], []
    todo = [(np.arange(len(points)), True)] if len(points) else []
    while todo:
        rows, opens = todo.pop()
        if opens:
            nodes.append([])
            order.append(rows[0])
        far = np.sqrt(((points[rows] - points[rows[0]]) ** 2).sum(axis=1))
        radius = float(far.max())
        nodes[-1].append((len(rows), radius))
        if len(rows) <= LEAF_ROWS or radius == 0:
            order.extend(rows[1:])
            nodes.extend([] for _ in rows[1:])
            continue
        children, rest, left, reach = [], rows, points[rows], radius / SHRINK
        while len(rest):
            near = ((left - left[0]) ** 2).sum(axis=1) <= reach * reach
            near[0] = True
            children.append(rest[near])
            rest, left = rest[~near], left[~near]
        # The first child goes on with the same centre, so it has to come next.
        todo.extend((child, i > 0) for i, child in reversed(list(enumerate(children))))
    return np.array(order, dtype=np.int64), nodes


def _augmented(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """``vectors`` with one more coordinate that gives all of them the greatest length, and that length."""
    squares = (vectors**2).sum(axis=1)
    top = squares.max(initial=0.0)
    return np.column_stack([vectors, np.sqrt(top - squares)]), float(np.sqrt(top))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _plant(rows: pa.Table) -> pa.Table:
    """The rows of one shard in tree order. Of rows that share an id, the least stays."""
    vectors, ids, labels = _matrix(rows["vector"], len(rows)), rows["id"].to_numpy(), rows["label"].to_numpy()
    first = np.lexsort((*vectors.T[::-1], labels, ids))
    first = first[np.r_[True, np.diff(ids[first]) != 0]]
    order, nodes = cover_tree(_augmented(vectors[first])[0])
    kept = first[order]
    return pa.table(
        {
            "shard": rows["shard"].take(pa.array(kept)),
            "place": pa.array(np.arange(len(kept)), pa.int32()),
            "id": pa.array(ids[kept]),
            "label": pa.array(labels[kept]),
            "vector": rows["vector"].take(pa.array(kept)),
            "nodes": pa.array(
                [[{"size": n, "radius": r} for n, r in own] for own in nodes],
                pa.list_(pa.struct([("size", pa.int32()), ("radius", pa.float64())])),
            ),
        }
    )


class _Best:
    """The ``k`` best rows found so far for every window: highest score first, then smallest id."""

    def __init__(self, windows: int, k: int):
        self.k = k
        self.score = np.full((windows, k), -np.inf)
        self.id = np.full((windows, k), np.iinfo(np.int64).max)

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(window)
        window = np.concatenate([window, np.repeat(touched, self.k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        ids = np.concatenate([ids, self.id[touched].ravel()])
        order = np.lexsort((ids, -score, window))
        window, score, ids = window[order], score[order], ids[order]
        begin = np.searchsorted(window, touched)
        pick = begin[:, None] + np.arange(self.k)
        self.score[touched], self.id[touched] = score[pick], ids[pick]


def _thin(scores: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """Of the fitting entries of every column keep the ``k`` highest, the upper ones of equal scores."""
    if len(scores) <= k:
        return fits
    masked = np.where(fits, scores, -np.inf)
    least = np.partition(masked, len(scores) - k, axis=0)[len(scores) - k]
    above, level = masked > least, (masked == least) & fits
    return above | (level & (np.cumsum(level, axis=0) <= k - above.sum(axis=0)))


def search_tree(tree: dict, queries: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, k: int) -> _Best:
    """Search one tree for the ``k`` best allowed rows of every window, ``low`` to ``high`` inclusive.

    Window ``w`` holds inner products with ``queries[owner[w]]``. ``allowed(rows)`` says which rows may
    go to which windows. Windows are searched together: the next node is the one with the
    highest bound for any of them. Each centre is a row itself, so its exact score both bounds
    the node and is an answer. Nodes of ``LEAF_ROWS`` rows or fewer are scored row by row.
    """
    vectors, ids, nodes = tree["vectors"], tree["ids"], tree["nodes"]
    best = _Best(len(owner), k)
    length = np.sqrt((queries**2).sum(axis=1))
    top = np.sqrt((vectors**2).sum(axis=1).max(initial=0.0))

    def score(rows: np.ndarray) -> np.ndarray:
        rows_by_id = np.argsort(ids[rows], kind="stable")
        sorted_rows = rows[rows_by_id]
        exact = vectors[sorted_rows] @ queries.T
        spread = exact[:, owner]
        fits = (spread >= np.maximum(low, best.score[:, -1])) & (spread <= high) & allowed(sorted_rows)
        if np.count_nonzero(fits) > 4 * k * len(owner):
            fits = _thin(spread, fits, k)
        row, window = np.nonzero(fits)
        if len(row):
            best.add(window, spread[row, window], ids[sorted_rows[row]])
        back = np.empty_like(exact)
        back[rows_by_id] = exact
        return back

    def bounds(centre: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that a row within ``radius`` of a centre can have. All rows lie on a
        sphere, so angles add up; a little slack covers rounding."""
        reach = 2 * np.arcsin(min(1.0, radius / (2 * top))) if top else 0.0
        size = np.maximum(length * top, 1e-300)
        angle = np.arccos(np.clip(centre / size, -1, 1))
        slack = 1e-6 * size + 1e-6
        return np.cos(np.minimum(angle + reach, np.pi)) * size - slack, np.cos(np.maximum(angle - reach, 0)) * size + slack

    def useful(centre: np.ndarray, radius: float) -> float:
        """The highest bound among windows that the node may still serve; minus infinity if none."""
        least, most = (b[owner] for b in bounds(centre, radius))
        still = (most >= np.maximum(low, best.score[:, -1])) & (least <= high)
        return most[still].max(initial=-np.inf)

    if not len(ids) or not len(owner):
        return best
    centre = score(np.array([0]))[0]
    heap = [(-np.inf, 0, 0, centre)]
    while heap:
        _, at, depth, centre = heapq.heappop(heap)
        size, radius = nodes[at][depth]
        if useful(centre, radius) == -np.inf:
            continue
        if len(nodes[at]) == depth + 1:
            if size > 1:
                score(np.arange(at + 1, at + size))
            continue
        # The first child shares the centre; the others begin where the one before them ends.
        starts, end = [], at + size
        child = at + nodes[at][depth + 1][0]
        while child < end:
            starts.append(child)
            child += nodes[child][0][0]
        found = score(np.array(starts)) if starts else ()
        for start, level, exact in [(at, depth + 1, centre), *((s, 0, x) for s, x in zip(starts, found))]:
            if nodes[start][level][0] > 1:
                bound = useful(exact, nodes[start][level][1])
                if bound > -np.inf:
                    heapq.heappush(heap, (-bound, start, level, exact))
    return best


def _tree(rows: pa.Table) -> dict:
    rows = rows.take(pa.array(np.argsort(rows["place"].to_numpy())))
    nodes = [[(n["size"], n["radius"]) for n in own] for own in rows["nodes"].to_pylist()]
    return {"vectors": _matrix(rows["vector"], len(rows)), "ids": rows["id"].to_numpy(), "labels": rows["label"].to_numpy(), "nodes": nodes}


def _found(best: _Best, **keys: np.ndarray) -> pa.Table:
    window, slot = np.nonzero(best.score > -np.inf)
    named = {name: pa.array(values[window]) for name, values in keys.items()}
    return pa.table({**named, "found": pa.array(best.id[window, slot]), "score": pa.array(best.score[window, slot].astype(np.int64))})


def _search_positives(k: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        tree, n = _tree(rows) if len(rows) else {"ids": ()}, len(anchors)
        ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        allowed = lambda r: (tree["labels"][r][:, None] == labels) & (tree["ids"][r][:, None] != ids)
        if not len(rows) or not n:
            return _found(_Best(0, k), anchor=ids[:0])
        anywhere = np.full(n, np.inf)
        return _found(search_tree(tree, _matrix(anchors["vector"], n), np.arange(n), -anywhere, anywhere, allowed, k), anchor=ids)

    return search


def _search_negatives(k: int, low: int, high: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        n = len(anchors)
        lists = anchors["positives"].combine_chunks()
        owner, positives = np.repeat(np.arange(n), lists.value_lengths().to_numpy()), lists.flatten()
        names, scores = (np.asarray(positives.field(f), dtype=np.int64) for f in ("found", "score"))
        ids, labels = anchors["id"].to_numpy()[owner], anchors["label"].to_numpy()[owner]
        if not len(rows) or not n:
            return _found(_Best(0, k), anchor=ids[:0], positive=names[:0])
        tree = _tree(rows)
        allowed = lambda r: tree["labels"][r][:, None] != labels
        least, most = -(-low * scores // 100), high * scores // 100
        best = search_tree(tree, _matrix(anchors["vector"], n), owner, least.astype(float), most.astype(float), allowed, k)
        return _found(best, anchor=ids, positive=names)

    return search


def _search(tree: DataFrame, shards: int, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Search every shard for every anchor, in cells of one shard and one group of anchors."""
    groups = -(-anchors.count() // QUERY_ROWS)
    cells = tree.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(groups - 1, 0)))))
    dealt = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(groups, 1))).cast("int"))
    dealt = dealt.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    return cells.groupBy("shard", "group").cogroup(dealt.groupBy("to", "part")).applyInArrow(search, schema)


def _top(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that can be searched, their components scaled and rounded down.

    Rows with a NULL label or vector, or any component that is NULL or not finite, are left out.
    Shorter vectors are filled up with zeros.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = embeddings.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    filled = F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(max(width, 1)) - F.size("embedding")))
    return rows.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), filled.alias("vector"))


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For every anchor and each of its positives, the best negatives within the positive's window.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on ``id``. Scores are inner
    products of components scaled by ``scale`` and rounded down, exact up to 2**53. A negative scores
    ``low`` to ``high`` percent of the positive. Ties go to the smaller id. Repeated ids count once. Rows
    without a usable vector or label take no part. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; windows without a negative give no row.
    """
    vectors = saved(whole_vectors(embeddings, scale), "vectors")
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    n = vectors.count()
    shards = max(-(-n // SHARD_ROWS), min(cores, -(-n // 2048)), 1)
    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    tree = saved(sharded.groupBy("shard").applyInArrow(_plant, TREE), "cover-trees")
    anchors = tree.where(is_anchor).select("id", "label", "vector")
    near = _search(tree, shards, anchors, _search_positives(positives), "anchor long, found long, score long")
    near = saved(_top(near, ["anchor"], positives).drop("rank"), "positives")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("found", "score")).alias("positives"))
    asked = saved(anchors.join(windows, "id"), "anchors")
    schema = "anchor long, positive long, found long, score long"
    far = _top(_search(tree, shards, asked, _search_negatives(negatives, low, high), schema), ["anchor", "positive"], negatives)
    scores = near.select("anchor", F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    return far.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
