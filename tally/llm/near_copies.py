"""Jaccard join of documents on word shingles, with adaptive multi-match prefixes.

Every document is its set of distinct five-word shingles, ordered by their hashes. Two sets
of similarity 0.8 or more share at least L shingles among the first
``n - ceil(0.8 n) + L`` of either, for every L. A document starts with L = 1. Shingles of
more than ``COMMON`` different documents would make every pair of their documents a candidate; they
make none. Instead a document with k of them in its prefix lengthens the prefix by k and must
share k more shingles, of which at least one is then a rarer one. A document whose rarer
shingles still promise many candidates lengthens it further and asks for more shared shingles.

Documents made almost wholly of common shingles belong to large families of near copies, whose
members need not be similar to each other. For them all shingles count, not only a prefix: two
of them share the rarer shingles that they meet in, and at most as many common ones as either
has. Where the common ones alone could do, each is compared with the most typical document that
shares one, and pairs which that leaves in different components are compared one by one.
Every candidate is verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.llm.components import components
from tally.llm.sharing import bucket_bits, small_batches, small_side, stored
from tally.llm.words import mix, shingle_sets, text_slices

SIMILAR = 80  # percent
COMMON = 16  # documents
STRETCH = 6  # percent of a set by which its prefix may grow
BUSY = 32  # candidates for each further shared shingle that is asked for
FLUSH = 500_000  # shingles that a task holds before it sends them on


def _signature(shingles: np.ndarray) -> int:
    """The same number for equal sets, whatever document they come from."""
    return int(mix(np.sum(mix(shingles + np.uint64(len(shingles))), dtype=np.uint64)[None]).view(np.int64)[0])


def shingle_profile(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node) per row of ``docs``; equal sets have the same node, empty ones null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = list(shingle_sets(*part.words()))
            yield pa.record_batch(
                {
                    "doc_id": part.rows.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([_signature(s) if len(s) else None for s in sets], pa.int64()),
                }
            )

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, node bigint")


def _prefix(n: int) -> tuple[int, int]:
    """Length of the shortest prefix of a set of ``n``, and by how much it may grow."""
    return n - -(-SIMILAR * n // 100) + 1, STRETCH * n // 100


def _repeated_shingles(docs: DataFrame, whole: bool = False) -> DataFrame:
    """(shingle, node, beyond, shared_by): prefix shingles that more than one set has.

    ``whole``: all shingles, not only those of the prefix.

    ``beyond`` is the place after the end of the shortest prefix, 0 within it. Shingles
    travel as packed arrays, sorted and cut into buckets by hash. Of a shingle that a task
    finds in more than ``COMMON`` sets, only enough to show that go to its bucket; the rest are
    known to be common and spread over other buckets, so no bucket gathers them.
    """
    bits = bucket_bits(docs.sparkSession)

    def send(shingle: np.ndarray, node: np.ndarray, beyond: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(shingle)
        shingle, node, beyond = shingle[order], node[order], beyond[order]
        opens = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        place = np.arange(len(shingle)) - np.repeat(opens, np.diff(np.append(opens, len(shingle))))
        bucket = (shingle >> np.uint64(64 - bits)).astype(np.int64)
        bucket = np.where(place > COMMON, -1 - (node.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64), bucket)
        order = np.argsort(bucket, kind="stable")
        keys, cuts = np.unique(bucket[order], return_index=True)
        pack = lambda x: pa.array([p.tobytes() for p in np.split(x[order], cuts[1:])], pa.binary())
        yield pa.record_batch(
            {"bucket": pa.array(keys), "shingle": pack(shingle), "node": pack(node), "beyond": pack(beyond)}
        )

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        held, n_held = [], 0
        for part in text_slices(batches):
            for s in shingle_sets(*part.words()):
                if len(s) and (node := _signature(s)) not in sent:
                    sent.add(node)
                    short, more = _prefix(len(s))
                    s = s if whole else s[: short + more]
                    beyond = np.maximum(np.arange(1 - short, len(s) + 1 - short), 0).astype(np.int32)
                    held.append((s, np.full(len(s), node, np.int64), beyond))
                    n_held += len(s)
            if n_held >= FLUSH:
                yield from send(*map(np.concatenate, zip(*held)))
                held, n_held = [], 0
                if len(sent) > FLUSH:
                    sent.clear()
        if held:
            yield from send(*map(np.concatenate, zip(*held)))

    def gather(table: pa.Table) -> pa.Table:
        unpack = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        shingle, node, beyond = unpack("shingle", np.int64), unpack("node", np.int64), unpack("beyond", np.int32)
        order = np.lexsort((node, shingle))
        shingle, node, beyond = shingle[order], node[order], beyond[order]
        new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])))
        shingle, node, beyond = shingle[new], node[new], beyond[new]
        _, where, count = np.unique(shingle, return_inverse=True, return_counts=True)
        shared_by = count[where] if table.column("bucket")[0].as_py() >= 0 else np.full(len(node), COMMON + 1)
        keep = shared_by > 1
        return pa.table(
            {
                "shingle": shingle[keep],
                "node": node[keep],
                "beyond": beyond[keep],
                "shared_by": shared_by[keep].astype(np.int32),
            }
        )

    packed = docs.select(F.col("text").cast("string")).mapInArrow(
        scatter, "bucket bigint, shingle binary, node binary, beyond binary"
    )
    return packed.groupBy("bucket").applyInArrow(gather, "shingle bigint, node bigint, beyond int, shared_by int")


def _reaches(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """(node, n, reach, need, dense, common): how far each prefix grows and what a match takes."""
    common = F.col("shared_by") > COMMON
    per_node = shared.groupBy("node").agg(
        F.sort_array(F.collect_list(F.when(common, F.col("beyond")))).alias("places"),
        F.sum(F.when(~common, F.col("shared_by") - 1).otherwise(0)).alias("cost"),
    )
    # The smallest k with at most k common shingles in a prefix grown by k.
    stop = F.expr("array_position(transform(places, (p, i) -> p > i), true)")
    within = lambda k: F.size(F.filter("places", lambda p: p <= F.col(k)))
    return (
        per_node.join(sizes, "node")
        .withColumn("most", F.floor(F.col("n") * STRETCH / 100).cast("int"))
        .withColumn("k", F.when(stop > 0, stop - 1).otherwise(F.size("places")).cast("int"))
        .withColumn("dense", F.col("k") > F.col("most"))
        .withColumn("far", F.least("most", F.col("k") + F.floor(F.log2(1 + F.col("cost") / BUSY)).cast("int")))
        .withColumn("far_need", F.col("far") + 1 - within("far"))
        .withColumn("k_need", F.col("k") + 1 - within("k"))
        .withColumn("grown", ~F.col("dense") & (F.col("far_need") > F.col("k_need")))
        .select(
            "node",
            "n",
            F.when(F.col("dense"), F.col("most")).when(F.col("grown"), F.col("far")).otherwise(F.col("k")).alias("reach"),
            F.when(F.col("dense"), 1).when(F.col("grown"), F.col("far_need")).otherwise(F.col("k_need")).alias("need"),
            "dense",
        )
    )


def _sides(left: DataFrame, right: DataFrame, on: str, also: str) -> DataFrame:
    """Pairs of nodes that meet in a shingle and whose sizes allow the similarity."""
    a = left.select(on, *(F.col(c).alias(f"{c}_a") for c in left.columns if c != on))
    b = right.select(on, *(F.col(c).alias(f"{c}_b") for c in right.columns if c != on))
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR
    return a.join(b, on).where(also).where(fits)


def _common_could_do(met: str = "0"):
    """Whether ``met`` rarer shingles and the common ones of either document can be enough."""
    return f"(({met}) + least(held_a, held_b)) * {100 + SIMILAR} >= {SIMILAR} * (n_a + n_b)"


def _dense_documents(docs: DataFrame, nodes: DataFrame, reaches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Of documents made of common shingles: (node, n, held), their common shingles, and pairs that share rarer ones.

    ``held`` is the number of shingles that more than COMMON of these documents have.
    """
    dense = nodes.join(reaches.where("dense").select("node"), "node")
    ids = small_side(stored(dense.select("doc_id"), "dense-ids"))
    text = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(ids, "doc_id", "left_semi")
    shared = stored(_repeated_shingles(text, whole=True), "dense-shingles")
    common = shared.where(f"shared_by > {COMMON}")
    held = common.groupBy("node").agg(F.count("*").alias("held"))
    dense = stored(dense.join(held, "node", "left").select("node", "n", F.coalesce("held", F.lit(0)).alias("held")), "dense")
    rarer = shared.where(f"shared_by <= {COMMON}").select("shingle", "node").join(dense, "node")
    met = _sides(rarer, rarer, "shingle", "node_a < node_b").groupBy("node_a", "node_b", "n_a", "n_b", "held_a", "held_b")
    pairs = met.agg(F.count("*").alias("met")).where(_common_could_do("met"))
    return dense, common, pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _apart(dense: DataFrame, common: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) in different components whose common shingles alone could make them similar.

    The smaller of two such documents lacks at most a ninth of its shingles in the other. So of its
    common ones it's enough to look for the few rarest, one more than it may lack beside its rarer ones.

    Most documents with a common shingle belong to one component. They meet only those of other components, so
    a family that is linked already compares nothing, however large it is.
    """
    some = F.col("held") - F.ceil(F.col("n") * 2 * SIMILAR / (100 + SIMILAR)) + 1
    placed = dense.withColumn("some", some).where("some > 0").join(groups, "node", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "node")), "placed")
    members = common.join(placed, "node")
    per_component = members.groupBy("shingle", "component").agg(F.count("*").alias("_n"))
    main = per_component.groupBy("shingle").agg(
        F.max_by("component", F.struct("_n", "component")).alias("main"), F.count("*").alias("_components")
    )
    main = stored(main.where("_components > 1").select("shingle", "main"), "contested-shingles")
    order = Window.partitionBy("node").orderBy("shared_by", "shingle")
    asks = members.withColumn("_n", F.row_number().over(order)).where("_n <= some")
    columns = ["shingle", "node", "n", "held", "component"]
    asks = asks.join(main, "shingle").withColumn("in_main", F.col("component") == F.col("main"))
    members = members.join(main, "shingle").withColumn("in_main", F.col("component") == F.col("main"))
    smaller = "struct(n_a, held_a, node_a) < struct(n_b, held_b, node_b) and component_a <> component_b"
    found = [
        _sides(asks.where(a).select(columns), members.where(b).select(columns), "shingle", smaller)
        for a, b in (("not in_main", "true"), ("in_main", "not in_main"))
    ]
    found = found[0].union(found[1]).where(_common_could_do())
    return found.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose whole shingle sets are similar enough."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [s for s in shingle_sets(*part.words())]
            yield pa.record_batch(
                {
                    "node": pa.array([_signature(s) for s in sets], pa.int64()),
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                }
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                both = np.concatenate((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= SIMILAR * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
    ids = small_side(stored(needed.select("doc_id").distinct(), "compared-ids"))
    text = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(ids, "doc_id", "left_semi")
    sets = stored(text.select("text").mapInArrow(sets_of, "node bigint, shingles binary"), "compared-sets")
    sets = sets.dropDuplicates(["node"])
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(compare, "a bigint, b bigint")


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over pairs with Jaccard similarity of
    0.8 or more, the document's own included. Words are runs of bytes other than ASCII white
    space, A-Z in lower case. A text of fewer than five words is one shingle; null and empty
    texts have none and are linked with nothing. Repeated rows and ids give a row each. Other
    columns are ignored, and an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    profile = stored(shingle_profile(docs), "shingle-profile")
    nodes = stored(
        profile.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")),
        "shingle-nodes",
    )
    shared = stored(_repeated_shingles(docs), "repeated-shingles")
    reaches = stored(_reaches(shared, nodes.select("node", "n")), "prefixes")

    meets = shared.join(reaches, "node")
    light = meets.where(f"shared_by <= {COMMON} and beyond <= reach").select("shingle", "node", "n", "need")
    pairs = (
        _sides(light, light, "shingle", "node_a < node_b")
        .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .agg(F.count("*").alias("met"), F.min(F.least("need_a", "need_b")).alias("need"))
        .where("met >= need")
        .select("a", "b")
    )

    dense, common, dense_pairs = _dense_documents(docs, nodes, reaches)
    core = stored(
        shared.where(f"shared_by > {COMMON} and beyond = 0").select("shingle", "node").join(dense, "node"), "dense-prefixes"
    )
    share = (F.col("held") / F.col("n")).alias("share")
    typical = core.groupBy("shingle").agg(F.max(F.struct(share, "held", "node", "n")).alias("best"))
    typical = typical.select("shingle", "best.node", "best.n", "best.held")
    stars = _sides(core, typical, "shingle", "node_a <> node_b").where(_common_could_do())
    stars = stars.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
    pairs = pairs.union(dense_pairs).union(stars).distinct()
    links = stored(_verified(stored(pairs, "candidates"), docs, nodes), "similar")
    groups = stored(components(links), "groups")

    rest = stored(_apart(dense, common, groups), "candidates")
    if not rest.isEmpty():
        more = stored(_verified(rest, docs, nodes), "similar")
        groups = stored(components(links.union(more)), "groups")

    members = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(lowest, "component").select("node", "component_id")
    return profile.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each component the row of the smallest doc_id stays.

    Documents without words stay. Of rows that repeat a doc_id, all stay or go together.
    """
    found = stored(near_copies(docs), "near-copies")
    dropped = stored(found.where("doc_id <> component_id").select("doc_id").distinct(), "dropped-copies")
    return docs.join(small_side(dropped), "doc_id", "left_anti")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all ``documents`` of a folder."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
