"""Approximate nearest neighbours by largest inner product, from balanced posting lists.

Vectors are lengthened by one component so that all have the same norm; the
largest inner product then belongs to the nearest vector. Centroids from a
bounded sample define the posting lists. A vector near a boundary goes to every
list that is almost as near as its own. A query walks a neighbour graph of the
centroids and reads the lists whose distance is within a ratio of the nearest.
The more lists there are, the wider that ratio has to be, so it is chosen for each
index: some queries are compared with all vectors, and the ratio grows until their
lists hold enough of the true neighbours.
Long lists are cut into slices, so no task meets a whole crowded region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.llm.storage import stored

NEIGHBOURS = 20
# Centroids are fitted on this many vectors, or on SAMPLE_PER_LIST for each list where that is more; every vector is indexed.
SAMPLE, SAMPLE_PER_LIST = 16_384, 16
LIST_SIZE = 4096
# Lists grow with the table until their centroids, which every task holds, have this many components (16 MB).
CENTROID_NUMBERS = 2**21
# More centroids than this are fitted in two levels.
FIT_AT_ONCE = 1024
# Distances between vectors and centroids that are held at once (32 MB).
BLOCK = 2**22
GRAPH_DEGREE = 12
# Least squared distance, for vectors of length 1, that a search ratio multiplies.
CLOSEST = 0.01
# Squared distances, relative to the nearest centroid's; searches start at theirs and widen.
REPLICATE_WITHIN, SEARCH_WITHIN = 1.02, 1.25
MOST_REPLICAS = 4
# Share of the true neighbours that the lists read must hold, measured on this many queries.
LEAST_RECALL, TRIAL_QUERIES = 0.95, 256
# Vectors and queries that one task compares at once.
SLICE, QUERY_SLICE = 8192, 4096


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Vectors that can be compared, as ``vec_id`` and ``v`` (doubles), their dimension and largest norm.

    Left out are NULL and zero vectors, those with NULL or non-finite components,
    and those whose length isn't the commonest one.
    """
    v = F.col("embedding").cast("array<double>")
    good = vectors.select("vec_id", v.alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    common = (good.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"))
              .orderBy(F.desc("n"), "size").first())
    size, norm = (common["size"], common["norm"]) if common else (0, 1.0)
    return good.where(F.size("v") == size), size, norm


def _lengthened(v: np.ndarray, norm: float) -> np.ndarray:
    v = v / norm
    return np.hstack([v, np.sqrt(np.maximum(0, 1 - (v * v).sum(1, keepdims=True)))])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points * points).sum(1)[:, None] - 2 * points @ centroids.T + (centroids * centroids).sum(1), 0)


def _blocks(points: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """``points`` in blocks, at least one, whose distances to all centroids fit ``BLOCK``."""
    step = max(1, BLOCK // len(centroids))
    return (points[at:at + step] for at in range(0, max(1, len(points)), step))


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(block, centroids).argmin(1) for block in _blocks(points, centroids)])


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means on the distinct rows of a sample, started from rows picked at random.

    Many centroids are fitted in two levels: few coarse ones first, then those of
    each coarse cell by its share of the sample.
    """
    sample = np.unique(sample, axis=0)
    if lists > FIT_AT_ONCE:
        cell = _nearest(sample, fit_centroids(sample, int(lists**0.5), rounds))
        share = lists / len(sample)
        return np.vstack([fit_centroids(sample[cell == c], max(1, int(share * n)), rounds) for c, n in zip(*np.unique(cell, return_counts=True))])
    centroids = sample[np.random.default_rng(1).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = _nearest(sample, centroids)
        count = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


def centroid_graph(centroids: np.ndarray) -> np.ndarray:
    """Each centroid's nearest others, and the next one by number, so that every centroid can be reached."""
    near = []
    for block in _blocks(centroids, centroids):
        distance = _distances(block, centroids)
        closest = np.argpartition(distance, min(GRAPH_DEGREE, len(centroids) - 1), 1)[:, :GRAPH_DEGREE + 1]
        order = np.argsort(np.take_along_axis(distance, closest, 1), 1)
        near.append(np.take_along_axis(closest, order, 1)[:, 1:])
    near = np.vstack(near)
    return np.hstack([near, (np.arange(len(centroids))[:, None] + 1) % len(centroids)])


def lists_holding(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its nearest lists, nearest first, and which of them hold it."""
    replicas, found = min(MOST_REPLICAS, len(centroids)), []
    for block in _blocks(points, centroids):
        distance = _distances(block, centroids)
        near = np.argpartition(distance, replicas - 1, 1)[:, :replicas]
        near = np.take_along_axis(near, np.take_along_axis(distance, near, 1).argsort(1), 1)
        found.append((near, np.take_along_axis(distance, near, 1) <= REPLICATE_WITHIN * distance.min(1, keepdims=True)))
    near, held = zip(*found)
    return np.vstack(near), np.vstack(held)


def lists_within(queries: np.ndarray, centroids: np.ndarray, graph: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Query and list numbers of the lists whose squared distance is at most ``ratio`` times the nearest's.

    A query that all but coincides with a centroid counts as ``CLOSEST`` from it,
    because no multiple of nothing would reach another list. The walk starts at one
    centroid, moves to nearer neighbours, and goes on from every centroid that is
    within the ratio of the nearest one seen so far.
    """
    rows, lists, done = [], [], 0
    for block in _blocks(queries, centroids):
        row, near = _walk(block, centroids, graph, ratio)
        rows.append(row + done)
        lists.append(near)
        done += len(block)
    return np.concatenate(rows), np.concatenate(lists)


def _walk(queries: np.ndarray, centroids: np.ndarray, graph: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """``lists_within`` for one block of queries."""
    def limit(distance):
        return ratio * np.maximum(distance.min(1, keepdims=True), CLOSEST)

    distance = np.full((len(queries), len(centroids)), np.inf)
    walked = np.zeros(distance.shape, bool)
    query, at = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    while len(query):
        distance[query, at] = ((queries[query] - centroids[at]) ** 2).sum(1)
        open_ = (distance <= limit(distance)) & ~walked
        walked |= open_
        query, at = np.nonzero(open_)
        query, at = np.repeat(query, graph.shape[1]), graph[at].ravel()
        new = np.isinf(distance[query, at])
        query, at = np.divmod(np.unique(query[new] * len(centroids) + at[new]), len(centroids))
    return np.nonzero(distance <= limit(distance))


def lists_with_enough(queries: np.ndarray, centroids: np.ndarray, graph: np.ndarray, ratio: float, sizes: np.ndarray,
                      least: int) -> tuple[np.ndarray, np.ndarray]:
    """``lists_within``, with a wider ratio for queries whose lists hold fewer than ``least`` vectors by ``sizes``."""
    row, lists = lists_within(queries, centroids, graph, ratio)
    few = np.flatnonzero(np.bincount(row, sizes[lists], len(queries)) < min(least, sizes.sum()))
    if len(few):
        more, further = lists_with_enough(queries[few], centroids, graph, 2 * ratio, sizes, least)
        kept = ~np.isin(row, few)
        row, lists = np.concatenate([row[kept], few[more]]), np.concatenate([lists[kept], further])
    return row, lists


def _matrix(column: pa.Array | pd.Series, size: int) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.vstack(column.to_numpy()) if len(column) else np.zeros((0, size))


def _best_in_slice(key: tuple, vectors: pd.DataFrame, queries: pd.DataFrame, size: int, count: int) -> pd.DataFrame:
    """The ``count`` best candidates of one slice for every query that reads it."""
    out = []
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("vec_id")
        v, ids = _matrix(vectors["v"], size), vectors["vec_id"].to_numpy()
        # Copies of a vector score the same, so only the smallest ids of each can be among the best.
        distinct, copy_of = np.unique(v, axis=0, return_inverse=True)
        copy_of = copy_of.ravel()
        kept = pd.Series(copy_of).groupby(copy_of).cumcount().to_numpy() <= count
        v, ids, copy_of = v[kept], ids[kept], copy_of[kept]
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            q, own = _matrix(part["v"], size), part["query_id"].to_numpy()
            score = (q @ distinct.T)[:, copy_of]
            score[own[:, None] == ids] = -np.inf
            least = np.partition(score, -count, 1)[:, -count] if score.shape[1] > count else np.full(len(q), -np.inf)
            row, col = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            order = np.lexsort((ids[col], -score[row, col], row))
            row, col = row[order], col[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < count
            row, col = row[first], col[first]
            out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[col], "score": (q[row] * v[col]).sum(1)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _search_queries(q: np.ndarray) -> np.ndarray:
    return np.hstack([q / np.linalg.norm(q, axis=1, keepdims=True), np.zeros((len(q), 1))])


def _true_neighbour_lists(good: DataFrame, own: np.ndarray, q: np.ndarray, sample: np.ndarray, norm: float,
                          centroids: np.ndarray, count: int) -> pd.DataFrame:
    """``query`` (row of ``q``) and ``lists`` of the ``count`` best of all vectors for each query.

    The vectors in ``sample`` give a score that each query's neighbours reach at
    least, so a task returns few others, and never more than ``count`` a query.
    """
    score = q @ sample.T
    # A query may itself be in the sample, so one more has to reach the score; rounding must not lose equals.
    reached = np.partition(score, -count - 1, 1)[:, -count - 1] if score.shape[1] > count else np.full(len(q), -np.inf)
    reached = reached - 1e-9 * norm * np.linalg.norm(q, axis=1)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, held = np.full((len(q), count), -np.inf), np.zeros((len(q), count, q.shape[1]))
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                v = _matrix(part.column("v"), q.shape[1])
                new = q @ v.T
                new[(own[:, None] == part.column("vec_id").to_numpy()) | (new < reached[:, None])] = -np.inf
                top = np.argpartition(-new, min(count, len(v)) - 1, 1)[:, :count]
                scores, held = np.hstack([scores, np.take_along_axis(new, top, 1)]), np.concatenate([held, v[top]], 1)
                top = np.argpartition(-scores, count - 1, 1)[:, :count]
                scores, held = np.take_along_axis(scores, top, 1), np.take_along_axis(held, top[:, :, None], 1)
        row, k = np.nonzero(scores > -np.inf)
        near, holds = lists_holding(_lengthened(held[row, k], norm), centroids)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(scores[row, k]), pa.array([n[h].tolist() for n, h in zip(near, holds)], pa.list_(pa.int32()))],
                                         names=["query", "score", "lists"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    return (good.mapInArrow(best, "query long, score double, lists array<int>").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count).select("query", "lists").toPandas())


def wide_enough(queries: np.ndarray, neighbours: pd.DataFrame, centroids: np.ndarray, graph: np.ndarray, ratio: float) -> float:
    """The search ratio, from ``ratio`` up, whose lists hold ``LEAST_RECALL`` of the neighbours (``query``, ``lists``)."""
    while len(neighbours):
        reads = np.zeros((len(queries), len(centroids)), bool)
        reads[lists_within(queries, centroids, graph, ratio)] = True
        found = [reads[query, lists].any() for query, lists in zip(neighbours["query"], neighbours["lists"])]
        if np.mean(found) >= LEAST_RECALL:
            break
        ratio *= 1.04
    return ratio


def nearest_vectors(vectors: DataFrame, is_query, count: int = NEIGHBOURS, search_within: float = SEARCH_WITHIN) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the nearest vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on its
    rows. The score is the inner product in double precision; ties go to the
    smaller ``vec_id``, and a query is never its own neighbour. Unusable vectors
    (see ``usable_vectors``) are neither queries nor candidates. Searches read lists
    within ``search_within``, or further where that would miss too many neighbours
    or find fewer than ``count``.
    """
    good, size, norm = usable_vectors(vectors)
    good = stored(good.withColumn("query", F.coalesce(is_query, F.lit(False))))
    total = good.count()
    result = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = max(1, min(CENTROID_NUMBERS // (size + 1), -(-total // LIST_SIZE)))
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE, SAMPLE_PER_LIST * lists)).select("v").toArrow()
    sample = _matrix(sample.column("v").combine_chunks(), size)
    centroids = fit_centroids(_lengthened(sample, norm), lists)
    graph = centroid_graph(centroids)
    if len(centroids) > 1:
        trial = good.where("query").orderBy(F.xxhash64("vec_id", F.lit("trial")), "vec_id").limit(TRIAL_QUERIES).select("vec_id", "v").toPandas()
        q = _matrix(trial["v"], size)
        neighbours = _true_neighbour_lists(good, trial["vec_id"].to_numpy(), q, sample[:SAMPLE], norm, centroids, count) if len(q) else trial
        search_within = wide_enough(_search_queries(q), neighbours, centroids, graph, search_within)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                near, held = lists_holding(_lengthened(_matrix(part.column("v"), size), norm), centroids)
                row, k = np.nonzero(held)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).select(["vec_id", "v"]).columns,
                                                  pa.array(near[row, k].astype(np.int32)), pa.array(k == 0)], names=["vec_id", "v", "list", "nearest"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                row, lists = lists_with_enough(_search_queries(_matrix(part.column("v"), size)), centroids, graph, search_within, sizes, count + 1)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).select(["vec_id", "v"]).columns,
                                                  pa.array(lists.astype(np.int32))], names=["query_id", "v", "list"])

    posted = stored(good.mapInArrow(post, "vec_id long, v array<double>, list int, nearest boolean"))
    # Vectors by their nearest list, so that none counts twice.
    filled = posted.where("nearest").groupBy("list").count().toPandas()
    sizes = np.zeros(len(centroids), np.int64)
    sizes[filled["list"]] = filled["count"]
    probes = stored(good.where("query").mapInArrow(probe, "query_id long, v array<double>, list int"))
    # Every slice of a list meets every slice of the queries that read it.
    slices = posted.groupBy("list").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices")).join(
        probes.groupBy("list").agg(F.ceil(F.count("*") / QUERY_SLICE).cast("int").alias("query_slices")), "list")

    def dealt(table: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return (table.join(slices, "list").withColumn(own[:-1], F.pmod(F.xxhash64(key), own).cast("int"))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(key, "v", "list", "slice", "query_slice"))

    group = ["list", "slice", "query_slice"]
    found = (dealt(posted, "vec_id", "slices", "query_slices").groupBy(*group)
             .cogroup(dealt(probes, "query_id", "query_slices", "slices").groupBy(*group))
             .applyInPandas(lambda key, v, q: _best_in_slice(key, v, q, size, count), result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector among all others."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
