"""Find near-duplicate embeddings with a flat proximity graph.

Vectors of one label are dealt to the clusters around a few centroids, each vector to its nearest
ones, so the clusters overlap. Within each, a graph joins every vector with close neighbours that
lie in different directions (robust pruning). The neighbour lists of a vector from all its clusters
are united. A search starts at the medoid of a cluster and at the vector itself, follows the edges
towards the vector, and expands from everything that lies within the range, until no more turns up.
Matches near the limit are decided in double precision.

Clusters that grew too large are split at random, and searches visit all parts of a cluster. Many
searches in one cluster are dealt to several tasks. Only counts and a spanning set of the links
leave a task, so a large group of copies makes no list of pairs. In the end some searches are
repeated by comparing with every vector; if too much is missing, all search more clusters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected
from revlens.llm.rows import read, sized, stored

SIMILARITY = 0.93
SHARD = 4_000           # vectors of a cluster, on average
QUERIES = 4_000         # searches in one task, on average
COPIES = 2              # clusters that a vector is indexed in
PROBES = 4              # clusters that are searched for a vector
SAMPLE = 50_000         # vectors at most to fit the centroids of all labels on
PER_CENTROID = 32       # of them, for each centroid
DEGREE, POOL, SLACK = 16, 48, 1.2   # edges kept, neighbours to choose them from, and how readily a detour replaces an edge
PATIENCE = 12           # steps of a search without coming closer
AUDITED = 200           # searches that are checked against all vectors
RECALL = 0.95
CHUNK = 256
SURE = 1e-5             # error of single precision, with room to spare


def _once(value: Column, use) -> Column:
    """use(value), with the value worked out once per row instead of once per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unit_vectors(rows: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """The rows with `part` (label and length of the vector) and `unit`; null where a row can't be compared."""
    raw = F.col(vector_col).cast("array<double>")
    largest = F.array_max(F.transform(raw, F.abs))
    usable = (F.col(label_col).isNotNull() & (F.size(raw) > 0) & (largest > 0)
              & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    scaled = _once(largest, lambda m: F.transform(raw, lambda x: x / m))
    unit = _once(scaled, lambda v: _once(F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)), lambda norm: F.transform(v, lambda x: x / norm)))
    return (rows.withColumn("part", F.when(usable, F.struct(F.col(label_col).alias("label"), F.size(raw).alias("length"))))
            .withColumn("unit", F.when(usable, unit)))


def _matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Directions of k clusters, by a few rounds of spherical k-means."""
    centres = vectors[:k].copy()
    for _ in range(8):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _routed(points: DataFrame) -> DataFrame:
    """The points with `near`: the clusters of their part, nearest first. Parts of one cluster have no centroids."""
    large = points.groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") > SHARD)
    order = F.xxhash64("point")
    sample = (points.join(F.broadcast(large), "part").filter(F.pmod(order, F.lit(SHARD)) < PER_CENTROID)
              .orderBy(order).limit(SAMPLE).select(F.to_json("part").alias("part"), "unit", "n").toArrow())
    centres, columns = {}, points.columns
    names = np.array(sample["part"].to_pylist(), object)
    for name in set(names):
        rows = np.flatnonzero(names == name)
        wanted = -(-sample["n"][int(rows[0])].as_py() // SHARD)
        centres[name] = _centroids(_matrix(sample["unit"].take(rows)), max(1, min(wanted, len(rows) // 4)))

    def route(batches):
        for batch in batches:
            names, near = np.array(batch["name"].to_pylist(), object), [[0]] * len(batch)
            for name in set(names) & set(centres):
                rows = np.flatnonzero(names == name)
                ranked = np.argsort(-(_matrix(batch["unit"].take(pa.array(rows))) @ centres[name].T), 1)
                for row, clusters in zip(rows, ranked.tolist()):
                    near[row] = clusters
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(near, pa.list_(pa.int32()))], [*columns, "near"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    return points.withColumn("name", F.to_json("part")).mapInArrow(route, f"{kinds}, near array<int>")


def flat_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) in both directions. Each vector keeps its closest neighbours, except those that
    lie so much closer to one kept before that the way over it is short enough."""
    n = len(vectors)
    pool, edges = min(POOL, n - 1), []
    for start in range(0, n if pool > 0 else 0, CHUNK):
        own = np.arange(start, min(start + CHUNK, n))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        some = np.argpartition(-near, pool - 1, 1)[:, :pool]
        some = np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), 1), 1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, some, 1), 0))
        close = vectors[some]
        apart = np.sqrt(np.maximum(2 - 2 * close @ close.transpose(0, 2, 1), 0))
        left, rows = np.ones(some.shape, bool), np.arange(len(own))
        for _ in range(DEGREE):
            pick, any_left = left.argmax(1), left.any(1)
            edges.append(np.stack([own[any_left], some[rows, pick][any_left]]))
            left &= SLACK * apart[rows, pick] > away
            left[rows, pick] = False
    a, b = np.concatenate(edges, 1) if edges else np.zeros((2, 0), np.int64)
    return np.concatenate([a, b]), np.concatenate([b, a])


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The values sorted by owner, and where each owner's begin (and the end)."""
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(n + 1))


def range_search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ends: np.ndarray, first: np.ndarray,
                 limit: float) -> np.ndarray:
    """Which vectors the search finds within the limit, one row per query.

    The neighbours of vector v are ends[first[v]:first[v + 1]]; own[q] is the place of query q among
    the vectors, or -1.
    """
    m, n = len(queries), len(vectors)
    low = np.float32(-2)
    seen = np.full((m, n), low, np.float32)      # similarity, where known
    todo = np.full((m, n), low, np.float32)      # the same for vectors not yet expanded
    exact, queries, vectors = (queries, vectors), queries.astype(np.float32), vectors.astype(np.float32)
    medoid = int((vectors @ vectors.mean(0)).argmax())
    best, idle = np.full(m, low, np.float32), np.zeros(m, np.int64)

    def visit(q: np.ndarray, v: np.ndarray) -> None:
        new = np.zeros(m * n, bool)
        new[q * n + v] = True
        q, v = np.divmod(np.flatnonzero(new & (seen.ravel() == low)), n)
        seen[q, v] = todo[q, v] = np.einsum("ij,ij->i", queries[q], vectors[v])

    rows = np.arange(m)
    visit(np.concatenate([rows, rows[own >= 0]]), np.concatenate([np.full(m, medoid), own[own >= 0]]))
    while True:
        top = todo.argmax(1)
        score = todo[rows, top]
        closer = score > best
        best, idle = np.maximum(best, score), np.where(closer, 0, idle + 1)
        go = (score > low) & (idle < PATIENCE) & (score < limit - SURE)
        q, v = np.divmod(np.flatnonzero(todo.ravel() >= limit - SURE)[:CHUNK * 64], n)  # the rest has its turn in the next steps
        q, v = np.concatenate([q, rows[go]]), np.concatenate([v, top[go]])
        if not len(q):
            break
        todo[q, v] = low
        many = first[v + 1] - first[v]
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - first[v], many)
        visit(np.repeat(q, many), ends[at])
    q, v = np.nonzero(np.abs(seen - limit) < SURE)
    found = seen >= limit
    found[q, v] = np.einsum("ij,ij->i", exact[0][q], exact[1][v]) >= limit
    return found


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Components, as the smallest member of each, after linking a with b."""
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            return root
        root = root.copy()
        for x in (root[a], root[b], a, b):
            np.minimum.at(root, x, least)
        while (root[root] != root).any():
            root = root[root]


def _links(routed: DataFrame, graph: DataFrame, layout: DataFrame, members: DataFrame, probes: int, limit: float) -> DataFrame:
    """point, n, root: parts of the number of vectors linked with a point, and points of the same component."""
    key = ["part", "cluster", "split", "block"]
    blocks = (routed.select("part", F.explode(F.slice("near", 1, probes)).alias("cluster")).groupBy("part", "cluster")
              .agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks")))
    layout = sized(layout.join(blocks, ["part", "cluster"]))
    index = (members.join(graph, "point", "left").join(layout.select("part", "cluster", "blocks"), ["part", "cluster"])
             .select("part", "cluster", "split", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     "point", "unit", "copies", "home", "ends"))
    queries = (routed.select("part", "point", "unit", F.explode(F.slice("near", 1, probes)).alias("cluster"))
               .join(layout, ["part", "cluster"])
               .select("part", "cluster", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"),
                       F.pmod(F.xxhash64("point", F.lit("block")), F.col("blocks")).cast("int").alias("block"), "point", "unit"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["point", "n", "root"]
        points, ids = asked["point"].to_numpy(), held["point"].to_numpy()
        if not len(points) or not len(ids):
            return pa.table([pa.array(points), pa.array(np.zeros(len(points), np.int64)), pa.array(points)], names)
        order = np.argsort(ids)
        ids, vectors = ids[order], _matrix(held["unit"])[order]
        weight = np.where(held["home"].to_numpy(), held["copies"].to_numpy(), 0)[order]
        lists = held["ends"].combine_chunks().take(pa.array(order))
        ends, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().fill_null(0).to_numpy())
        place = np.minimum(np.searchsorted(ids, ends), len(ids) - 1)
        here = ids[place] == ends
        ends, first = _lists(owner[here], place[here], len(ids))
        own = np.minimum(np.searchsorted(ids, points), len(ids) - 1)
        own = np.where(ids[own] == points, own, -1)
        everyone, spot = np.unique(np.concatenate([ids, points]), return_inverse=True)
        root, counts, sought = np.arange(len(everyone)), np.zeros(len(points), np.int64), _matrix(asked["unit"])
        for start in range(0, len(points), CHUNK):
            part = slice(start, start + CHUNK)
            found = range_search(sought[part], own[part], vectors, ends, first, limit)
            member = np.flatnonzero(own[part] >= 0)
            found[member, own[part][member]] = False
            counts[part] = found @ weight
            q, v = np.nonzero(found)
            root = _join_roots(root, spot[len(ids) + start + q], spot[v])
        total = np.zeros(len(everyone), np.int64)
        total[spot[len(ids):]] = counts
        told = (total > 0) | (root != np.arange(len(everyone)))
        return pa.table([pa.array(everyone[told]), pa.array(total[told]), pa.array(everyone[root[told]])], names)

    return stored(queries.groupBy(*key).cogroup(index.groupBy(*key)).applyInArrow(search, "point long, n long, root long"))


def _recall(points: DataFrame, counts: DataFrame, limit: float) -> float:
    """Share of the links that the search found, for some vectors that are compared with every other one."""
    some = points.select("point").orderBy(F.xxhash64("point")).limit(AUDITED // 2)
    linked = counts.filter("n > 0").select("point").orderBy(F.xxhash64("point")).limit(AUDITED // 2)
    asked = (points.join(F.broadcast(some.union(linked).distinct()), "point").join(counts, "point", "left")
             .select(F.to_json("part").alias("name"), "point", "unit", F.coalesce("n", F.lit(0)).alias("n")).toArrow())
    if not len(asked):
        return 1.0
    names, ids, vectors = np.array(asked["name"].to_pylist(), object), asked["point"].to_numpy(), {}
    for name in set(names):
        vectors[name] = _matrix(asked["unit"].take(np.flatnonzero(names == name)))

    def compare(batches):
        for batch in batches:
            total, here = np.zeros(len(ids), np.int64), np.array(batch["name"].to_pylist(), object)
            for name in set(here) & set(vectors):
                rows = np.flatnonzero(here == name)
                near = vectors[name] @ _matrix(batch["unit"].take(pa.array(rows))).T >= limit
                near &= ids[names == name][:, None] != batch["point"].to_numpy()[rows]
                total[names == name] += near @ batch["copies"].to_numpy()[rows]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["point", "n"])

    true = (points.select(F.to_json("part").alias("name"), "point", "unit", "copies").mapInArrow(compare, "point long, n long")
            .groupBy("point").agg(F.sum("n").alias("n")).toPandas().set_index("point")["n"])
    expected = true.loc[ids].to_numpy()
    return float(np.minimum(expected, asked["n"].to_numpy()).sum() / max(expected.sum(), 1)) if expected.sum() else 1.0


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 limit: float = SIMILARITY, probes: int = PROBES) -> DataFrame:
    """One row per input row: id, n_links, component_id (the smallest id that links lead to) and kept.

    Rows link when their labels and the lengths of their vectors are equal and the cosine is at least
    `limit`. Rows without a label, and vectors that are null, empty or zero, or hold a null, NaN or
    infinite number, link with nothing. Repeated rows link with each other. A null id takes part; a
    component of such rows only has a null id, and none of them is kept.
    """
    known = stored(unit_vectors(rows.select(F.col(id_col).alias("id"), vector_col, label_col), vector_col, label_col)
                   .select("id", "part", "unit", F.monotonically_increasing_id().alias("row")))
    # equal vectors are one point from here on
    points = stored(known.filter("part is not null").groupBy("part", "unit").agg(F.min("row").alias("point"), F.count("*").alias("copies")))
    routed = stored(_routed(points))
    members = (routed.select("part", "point", "unit", "copies", F.posexplode(F.slice("near", 1, COPIES)).alias("rank", "cluster"))
               .withColumn("home", F.col("rank") == 0).drop("rank"))
    layout = sized(members.groupBy("part", "cluster").agg(F.ceil(F.count("*") / (2 * SHARD * COPIES)).cast("int").alias("splits")))
    members = stored(members.join(layout, ["part", "cluster"])
                     .withColumn("split", F.pmod(F.xxhash64("point"), F.col("splits")).cast("int")).drop("splits"))

    def build(held: pa.Table) -> pa.Table:
        ids = held["point"].to_numpy()
        ends, first = _lists(*flat_graph(_matrix(held["unit"]).astype(np.float32)), len(ids))
        return pa.table([held["point"], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids[ends]))], ["point", "ends"])

    lists = members.select("part", "cluster", "split", "point", "unit").groupBy("part", "cluster", "split").applyInArrow(build, "point long, ends array<long>")
    graph = stored(lists.groupBy("point").agg(F.array_distinct(F.flatten(F.collect_list("ends"))).alias("ends")))
    clusters = routed.agg(F.max(F.size("near"))).first()[0] or 0
    while True:
        links = _links(routed, graph, layout, members, probes, limit)
        counts = stored(links.groupBy("point").agg(F.sum("n").alias("n")).filter("n > 0"))
        if probes >= clusters or _recall(points, counts, limit) >= RECALL:
            break
        probes *= 2
    joined = connected(links.select(F.col("point").alias("a"), F.col("root").alias("b")))
    placed = (known.join(points, ["part", "unit"], "left").join(counts, "point", "left")
              .join(joined.withColumnRenamed("id", "point"), "point", "left")
              .select("id", F.coalesce(F.col("n") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
                      F.coalesce("component", "point", "row").alias("component")))
    placed = stored(placed)
    least = placed.filter("n_links > 0").groupBy("component").agg(F.min("id").alias("least"))
    own = F.when(F.col("n_links") > 0, F.col("least")).otherwise(F.col("id"))
    return placed.join(least, "component", "left").select(
        "id", "n_links", own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(False)).alias("kept"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among the embeddings of each label."""
    return link_vectors(read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
