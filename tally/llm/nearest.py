"""Approximate nearest neighbours by inner product, over pruned graphs.

Distinct vectors of about the same length are spread over shards of bounded size. In each shard they join a
directed graph in batches: a greedy search proposes neighbours, and pruning keeps a neighbour only if no nearer one
that was kept is closer to it by a factor. Vectors get one more component that makes them all equally long,
so that nearness in the graph and the largest inner product are the same thing. Each shard compares searches for
some of its own vectors with a full scan and widens its beam until they agree. Blocks of
queries run a beam search over every shard; scores are computed anew in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.llm.sharing import small_side, stored

NEIGHBOURS = 20
QUERY_EVERY = 20
SHARD_VECTORS = 5_000
QUERY_BLOCK = 1_000
BATCH = 250  # vectors inserted or searched for at a time
DEGREE, MOST_DEGREE = 32, 48  # edges of a node after and before pruning
BUILD_BEAM, SEARCH_BEAM = 64, 96
RECALL, TRIALS = 0.95, 100  # share of the nearest that a shard's beam must find for so many of its own vectors
SPREAD = 1.2


class Graph:
    """A directed graph over the rows of ``points``, all of the same length."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None, entry: int = 0):
        self.points, self.entry = points, entry
        self.edges = np.full((len(points), MOST_DEGREE), -1, np.int32) if edges is None else edges

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query the ``beam`` best points found, best first, and their inner products; -1 where fewer."""
        m = len(queries)
        seen = np.zeros((m, len(self.points)), bool)
        ids, near = np.full((m, beam), -1), np.full((m, beam), -np.inf, np.float32)
        done = np.ones((m, beam), bool)
        ids[:, 0], near[:, 0], done[:, 0] = self.entry, queries @ self.points[self.entry], False
        seen[:, self.entry] = True
        while len(rows := np.flatnonzero(~done.all(1))):
            at = np.where(done[rows], -np.inf, near[rows]).argmax(1)
            done[rows, at] = True
            found = self.edges[ids[rows, at]]
            new = (found >= 0) & ~seen[rows[:, None], found]
            seen[np.repeat(rows, new.sum(1)), found[new]] = True
            score = np.einsum("ijk,ik->ij", self.points[found], queries[rows])
            score[~new] = -np.inf
            all_near = np.concatenate((near[rows], score), 1)
            keep = np.argpartition(-all_near, beam - 1, 1)[:, :beam]
            near[rows] = np.take_along_axis(all_near, keep, 1)
            ids[rows] = np.take_along_axis(np.concatenate((ids[rows], np.where(new, found, -1)), 1), keep, 1)
            done[rows] = np.take_along_axis(np.concatenate((done[rows], ~new), 1), keep, 1)
        order = np.argsort(-near, 1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)

    def prune(self, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each node at most DEGREE of its candidates ``others`` (-1 for none), near and in different directions."""
        length = float(self.points[0] @ self.points[0])
        apart = lambda product: np.sqrt(np.maximum(2 * (length - product), 0))
        far = apart(np.einsum("ijk,ik->ij", self.points[others], self.points[nodes]))
        far[(others < 0) | (others == nodes[:, None])] = np.inf
        order = np.argsort(far, 1)
        others, far = np.take_along_axis(others, order, 1), np.take_along_axis(far, order, 1)
        points = self.points[others]
        between = apart(np.einsum("ijk,ilk->ijl", points, points))
        kept, alive, rows = np.full((len(nodes), MOST_DEGREE), -1, np.int32), np.isfinite(far), np.arange(len(nodes))
        for i in range(DEGREE):
            if not alive.any():
                break
            first = alive.argmax(1)
            some = alive[rows, first]
            kept[some, i] = others[rows, first][some]
            alive &= SPREAD * between[rows, first] > far
            alive[rows, first] = False
        return kept

    def insert(self, nodes: np.ndarray, others: np.ndarray) -> None:
        """Link ``nodes`` to the best of ``others`` and back; full lists are pruned."""
        self.edges[nodes] = self.prune(nodes, others)
        linked = self.edges[nodes]
        to, back = linked[linked >= 0], np.repeat(nodes, (linked >= 0).sum(1))
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        targets, first, count = np.unique(to, return_index=True, return_counts=True)
        lists = np.full((len(targets), MOST_DEGREE + int(count.max(initial=0))), -1, np.int32)
        lists[:, :MOST_DEGREE] = self.edges[targets]
        row = np.repeat(np.arange(len(targets)), count)
        known = (lists[row, :MOST_DEGREE] == back[:, None]).any(1)
        lists[row, MOST_DEGREE + np.arange(len(to)) - np.repeat(first, count)] = np.where(known, -1, back)
        lists = np.take_along_axis(lists, np.argsort(lists < 0, 1, kind="stable"), 1)
        full = (lists >= 0).sum(1) > MOST_DEGREE
        self.edges[targets[~full]] = lists[~full, :MOST_DEGREE]
        for part in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // BATCH) or 1):
            self.edges[targets[part]] = self.prune(targets[part], lists[part])


def _equally_long(vectors: np.ndarray) -> np.ndarray:
    """The rows with one more component that gives all of them the length 1."""
    vectors = vectors / np.abs(vectors).max()
    square = (vectors * vectors).sum(1)
    rest = np.sqrt(np.maximum(square.max() - square, 0))
    return (np.column_stack((vectors, rest)) / np.sqrt(square.max())).astype(np.float32)


def _directions(queries: np.ndarray) -> np.ndarray:
    """Queries as points to search for."""
    queries = queries / np.abs(queries).max(1, keepdims=True)
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack((unit, np.zeros(len(unit)))).astype(np.float32)


def beam_width(graph: Graph, vectors: np.ndarray, k: int) -> int:
    """The first doubling of SEARCH_BEAM that finds RECALL of the k nearest of TRIALS vectors of the graph."""
    trials = _directions(vectors[:: -(-len(vectors) // TRIALS)])
    k = min(k, len(vectors))
    least = np.partition(trials @ graph.points.T, -k, 1)[:, -k]  # score of the last of the k nearest
    beam = max(SEARCH_BEAM, k)
    while beam < len(vectors):
        _, near = graph.search(trials, beam)
        if (near[:, :k] >= least[:, None] - 1e-6).mean() >= RECALL:
            break
        beam *= 2
    return beam


def build_graph(vectors: np.ndarray) -> Graph:
    """The graph of one shard's vectors (rows), which come in any order."""
    points = _equally_long(vectors)
    graph = Graph(points, entry=int((points @ points.mean(0)).argmax()))
    order = np.concatenate(([graph.entry], np.delete(np.arange(len(points)), graph.entry)))
    start = order[:BATCH]
    graph.insert(start, np.repeat(start[None], len(start), 0))
    for at in range(BATCH, len(order), BATCH):
        nodes = order[at : at + BATCH]
        found, _ = graph.search(points[nodes], BUILD_BEAM)
        graph.insert(nodes, found)
    return graph


def _distinct(vectors: DataFrame, k: int) -> DataFrame:
    """(embedding, ids): every distinct vector with its k + 1 smallest ids; no query needs more of them."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = vectors.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    return first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _octave():
    """The power of two nearest to a vector's length, so one long vector doesn't crowd the others of its shard."""
    top = F.array_max(F.transform("embedding", F.abs))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / top) * (x / top))
    return F.round(F.log2(top) + F.log2(square) / 2).cast("int")


def _spread(df: DataFrame) -> DataFrame:
    """``df`` with its shards over all shuffle partitions: they are few bytes but much work, so small ones stay apart."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "size", "octave", "shard")


def build_index(vectors: DataFrame, k: int = NEIGHBOURS) -> tuple[DataFrame, DataFrame]:
    """One row per shard with its packed graph, and the number of shards per vector size and length."""
    distinct = _distinct(vectors, k).withColumns({"size": F.size("embedding"), "octave": _octave()})
    distinct = stored(distinct, "distinct-vectors")
    shards = distinct.groupBy("size", "octave").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    shards = stored(shards, "shards")

    def build(table: pa.Table) -> pa.Table:
        size = len(table.column("embedding")[0])
        vectors = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, size)
        ids = table.column("ids").to_pylist()
        graph = build_graph(vectors)
        packed = {
            "vectors": vectors.tobytes(),
            "edges": graph.edges.tobytes(),
            "ids": np.array([i for own in ids for i in own], np.int64).tobytes(),
            "n_ids": np.array([len(own) for own in ids], np.int64).tobytes(),
        }
        numbers = {"entry": graph.entry, "beam": beam_width(graph, vectors, k)}
        row = {name: table.column(name)[:1] for name in ("size", "octave", "shard")}
        row |= {name: pa.array([n], pa.int32()) for name, n in numbers.items()}
        return pa.table(row | {name: pa.array([data], pa.binary()) for name, data in packed.items()})

    placed = distinct.join(small_side(shards), ["size", "octave"])
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("embedding"), "shards").cast("int")).drop("shards")
    schema = "size int, octave int, shard int, entry int, beam int, vectors binary, edges binary, ids binary, n_ids binary"
    return stored(_spread(placed).groupBy("size", "octave", "shard").applyInArrow(build, schema), "graphs"), shards


def _search_shard(row: dict, k: int) -> pa.RecordBatch:
    """The k nearest of a shard for each query of a block."""
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["size"])
    graph = Graph(_equally_long(vectors), np.frombuffer(row["edges"], np.int32).reshape(-1, MOST_DEGREE), row["entry"])
    ids, n_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["n_ids"], np.int64)
    first = np.cumsum(n_ids) - n_ids
    queries, query_ids = np.array(row["queries"], np.float64), np.array(row["query_ids"], np.int64)
    out = []
    for at in range(0, len(queries), BATCH):
        block = slice(at, at + BATCH)
        found, _ = graph.search(_directions(queries[block]), row["beam"])
        for query, own, hits in zip(queries[block], query_ids[block], found):
            hits = hits[hits >= 0]
            score = (vectors[hits] * query).sum(1)
            count = n_ids[hits]
            near = ids[np.repeat(first[hits] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            score = np.repeat(score, count)
            score, near = score[near != own], near[near != own]
            best = np.lexsort((near, -score))[:k]
            out.append((np.full(len(best), own), near[best], score[best]))
    return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every row of ``queries`` (both vec_id and embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties go to
    the smaller vec_id, and a row with the query's own id is left out. Vectors that are null, all zero or hold null,
    NaN or infinite components take no part, nor do ids that are null. Vectors of different sizes
    aren't compared. A repeated query id with one vector is one query. Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where("vec_id is not null")
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))).distinct()

    index, shards = build_index(usable(vectors), k)
    asked = usable(queries)
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    packed = asked.groupBy(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("rows")
    )
    packed = packed.select("size", F.col("rows.vec_id").alias("query_ids"), F.col("rows.embedding").alias("queries"))
    everywhere = packed.join(small_side(shards), "size").withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _search_shard(batch.slice(i, 1).to_pylist()[0], k)

    found = _spread(everywhere.drop("shards")).join(index, ["size", "octave", "shard"]).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of all ``embeddings`` of a folder for every vector whose id is divisible by QUERY_EVERY."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
