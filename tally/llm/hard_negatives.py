"""Hard negatives of anchor vectors, ranked by exact integer inner products.

Components become integers, ``floor(256 x)``. The rows are compared with the anchors in blocks, and a
block's products come from few multiplications: the components of several rows, made non-negative
by a bias, are separated fields of one wide integer, so that one multiplication with an anchor's component serves
all of them and the fields of the sum are the rows' products. Fields that fit into 53 bits
travel in doubles, where matrix products of integers are exact; wider ones in Python's integers.

A first pass over the blocks finds each anchor's positives, a second one the negatives near them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.sharing import stored
from tally.operators.rank import top_k_per_group

SCALE = 256
POSITIVES = NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
BLOCK_VALUES = 1 << 22  # components in a block of rows, and scores computed at a time
EXACT_BITS = 53  # integers that a double holds
WIDE_FIELDS = 32  # rows in one of Python's integers
LONG = np.iinfo(np.int64)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE x)`` of every component, as integers in doubles."""
    return np.floor(SCALE * vectors.astype(np.float64))


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact product of every query with every row, both integers held in doubles."""
    if not queries.size or not rows.size:
        return np.zeros((len(queries), len(rows)), np.int64)
    bias_q, bias_r = (-min(0, int(x.min())) for x in (queries, rows))
    most = queries.shape[1] * (int(queries.max()) + bias_q) * (int(rows.max()) + bias_r)
    bits = max(1, most.bit_length())
    fields = EXACT_BITS // bits
    if not fields:
        fields = WIDE_FIELDS
        queries, rows = (np.vectorize(int, otypes=[object])(x) for x in (queries, rows))
    lifted = queries + bias_q
    # Field j of a wide integer belongs to row j of its group; the last group is filled up with zeros.
    padded = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), rows.dtype)
    padded[: len(rows)] = rows + bias_r
    groups = padded.reshape(-1, fields, rows.shape[1])
    wide = sum(groups[:, j] * (1 << bits * j) for j in range(fields))
    total = lifted @ wide.T
    total = total if total.dtype == object else total.astype(np.int64)
    split = np.stack([(total >> bits * j) & ((1 << bits) - 1) for j in range(fields)], 2)
    products = split.reshape(len(queries), -1)[:, : len(rows)]
    products = products - bias_r * lifted.sum(1)[:, None] - bias_q * rows.sum(1)[None]
    return products if products.dtype == object else products.astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, best first, ties to the earlier place."""
    places = np.arange(len(scores))
    if len(scores) > k and scores.dtype != object:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding, size): one row for each id whose vector and label can be compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null").where(F.coalesce(finite, F.lit(False)))
    one = rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    return one.select("vec_id", F.col("row.label").cast("bigint").alias("label"), "row.embedding", F.size("row.embedding").alias("size"))


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a group's rows, which all have the same size."""
    values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return whole_numbers(values.reshape(len(table), table.column("size")[0].as_py()))


def _compared(rows: DataFrame, anchors: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """What ``pick`` finds for each anchor in each block of rows.

    ``pick(anchor, scores, ids, same)`` gets one anchor's row, the scores and ids of a block in the order of ids, and
    which of them share the anchor's label; it yields result rows. Every block of rows meets
    every block of anchors once, and no task holds more than one block of each.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(df: DataFrame, least: int) -> int:
        values, n = df.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
        return max(1, -(-values // BLOCK_VALUES), min(least, n // 1_000))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(left) and len(right):
            left = left.sort_by("vec_id")
            ids, labels, matrix = left.column("vec_id").to_numpy(), left.column("label").to_numpy(), _matrix(left)
            asked, step = _matrix(right), max(1, BLOCK_VALUES // len(left))
            others = right.drop_columns(["embedding"]).to_pylist()
            for at in range(0, len(right), step):
                scores = inner_products(asked[at : at + step], matrix)
                for anchor, own in zip(others[at : at + step], scores):
                    found += pick(anchor, own, ids, labels == anchor["label"])
        columns = list(zip(*found)) or [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    names = [part.split()[0] for part in schema.split(", ")]
    n_rows, n_anchors = blocks(rows, partitions), blocks(anchors, 1)
    placed = lambda df, name, n: df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
    everywhere = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    left = everywhere(placed(rows, "block", n_rows), "part", n_anchors)
    right = everywhere(placed(anchors, "part", n_anchors), "block", n_rows)
    key = ["size", "block", "part"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, schema)


def _as_long(score) -> int:
    return int(min(max(score, LONG.min), LONG.max))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The ``negatives`` hardest negatives for each anchor and each of its ``positives`` best positives.

    Both tables have vec_id, embedding and label; anchors are looked up in ``vectors`` by vec_id. Positives
    are the other rows of the anchor's label with the highest scores. A negative has another label and a score from
    LEAST_PERCENT of the positive's up to the positive's own. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score, highest scores first, ties to the smaller vec_id.

    Rows take no part if their id, label or vector is null or if a component is null, NaN or infinite (256 times
    it, too). Of rows that repeat an id, the one with the smallest label, then vector, counts. Vectors of
    different sizes aren't compared. Scores beyond 64 bits are ranked exactly within a block and returned as the
    largest or smallest long. Other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(_usable(vectors), "labelled-vectors")
    asked = stored(rows.join(anchors.select(F.col("vec_id").cast("bigint")).distinct(), "vec_id", "left_semi"), "anchors")

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        own = np.flatnonzero(same & (ids != anchor["vec_id"]))
        for at in own[_best(scores[own], positives)]:
            yield anchor["vec_id"], int(ids[at]), _as_long(scores[at])

    def near_positives(anchor: dict, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        least = min(-(-LEAST_PERCENT * p["score"] // 100) for p in anchor["positives"])
        other = np.flatnonzero(~same & (scores >= least))
        for p in anchor["positives"]:
            fits = other[(scores[other] <= p["score"]) & (scores[other] >= -(-LEAST_PERCENT * p["score"] // 100))]
            for at in fits[_best(scores[fits], negatives)]:
                yield anchor["vec_id"], p["vec_id"], int(ids[at]), p["score"], _as_long(scores[at])

    near = _compared(rows, asked, same_label, "anchor_id bigint, vec_id bigint, score bigint")
    best = top_k_per_group(near, "anchor_id", "score", positives, "vec_id")
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    with_positives = stored(asked.join(lists, "vec_id"), "anchors-with-positives")
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    found = _compared(rows, with_positives, near_positives, schema)
    ranked = top_k_per_group(found, ["anchor_id", "positive_id"], "negative_score", negatives, "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
