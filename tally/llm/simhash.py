"""Near copies by SimHash, with distances to reference fingerprints as a filter.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's three-word
shingles. Fingerprints that differ in few bits are found in three steps. They are cut into parts, and two of
them agree in all parts but LINKED at least, so only fingerprints with equal parts meet. Each one brings a row of
its distances to many reference fingerprints: two that differ in d bits have distances that differ by
at most d for every reference, so pairs with a larger difference are discarded. The rest is verified.

Where many fingerprints agree in some parts, their members are cut into more parts, which fewer share. Of
what a group links, only a spanning forest leaves it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tally.llm.components import components
from tally.llm.sharing import bucket_bits, small_batches, small_side, stored
from tally.llm.words import TextSlice, mix, text_slices

BITS = 64
LINKED = 3  # differing bits
SHINGLE = 3  # words
HASH_SEED = 42
REFERENCES = mix(np.arange(1, 17, dtype=np.uint64))
#: In how many parts fingerprints are cut, one after the other, as long as groups are too large.
PARTS = (4, 6, 8, 16)
GROUP = 4_096  # with 16 parts, no more can share all but three of them
_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the hashes of the shingles of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""
    start, stop = part.spans()
    data = np.frombuffer(part.data.tobytes().lower(), np.uint8)
    # Keep the words and one blank after each, so that a shingle is one run of bytes.
    keep = np.zeros(len(data) + 1, np.int64)
    keep[start] += 1
    np.subtract.at(keep, stop, 1)
    keep = np.cumsum(keep)[:-1].astype(bool)
    after = stop[stop < len(data)]
    after = after[~keep[after]]
    data = data.copy()
    data[after] = 0x20
    keep[after] = True
    place = np.cumsum(keep) - 1
    packed = memoryview(data[keep].tobytes())

    first_word = np.searchsorted(start, part.offsets)
    n_words = np.diff(first_word)
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(n)))
    word = np.arange(first[-1]) - np.repeat(first[:-1] - first_word[:-1], n)
    last = np.minimum(word + SHINGLE, np.repeat(first_word[1:], n)) - 1
    begin, end = place[start[word]].tolist(), (place[stop[last] - 1] + 1).tolist()
    digests = b"".join([xxh64_digest(packed[a:b], HASH_SEED) for a, b in zip(begin, end)])
    return np.frombuffer(digests, ">u8").astype(np.uint64), first


def _majorities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the bits that more than half of its hashes have; 0 for a text without any."""
    prints, n = np.zeros(len(first) - 1, np.uint64), np.diff(first)
    if not len(hashes):
        return prints
    # Eight counts share a number, one in each byte, so up to 255 hashes are added at a time.
    cuts = np.union1d(first[:-1][n > 0], np.arange(0, len(hashes), 255))
    owners = np.searchsorted(cuts, first[:-1][n > 0])
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), owners)
        ones = (2 * counts > n[n > 0, None]).astype(np.uint8)
        prints[n > 0] |= np.ascontiguousarray(ones).view(np.uint64)[:, 0] << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; the 64 bits are those of a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = _majorities(*_shingle_hashes(part)).view(np.int64)
            yield pa.record_batch({"doc_id": part.rows.column("doc_id"), "fingerprint": prints})

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _masks(parts: int) -> np.ndarray:
    """Each choice of all parts but LINKED, as the bits that they cover."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    covers = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return np.array([sum(c) for c in combinations(covers, parts - LINKED)], np.uint64)


def _keyed(nodes: DataFrame, parts: int) -> DataFrame:
    """Every node once for each choice of parts: key (the choice and its bits), fingerprint, doc_id, distances."""
    masks = _masks(parts)
    salts = mix(np.arange(1, len(masks) + 1, dtype=np.uint64) * np.uint64(parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.uint8)
            distances = pa.array([row.tobytes() for row in distances], pa.binary())
            for mask, salt in zip(masks, salts):
                key = mix((prints & mask) ^ salt).view(np.int64)
                yield pa.record_batch([key, *batch.columns, distances], ["key", *batch.schema.names, "distances"])

    return nodes.mapInArrow(run, "key bigint, fingerprint bigint, doc_id bigint, distances binary")


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members ``a[i]`` and ``b[i]`` the same, smallest group, and so all that they are linked with."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def links_of_groups(key: np.ndarray, prints: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest (a, b), as places, of the members with equal keys that differ in LINKED bits or fewer.

    Members with one key are ordered by their distance to the first reference and compared with those after them,
    as long as that distance allows it.
    """
    order = np.lexsort((distances[:, 0], key))
    key, prints, distances = key[order], prints[order], distances[order].astype(np.int8)
    group, open_, step = np.arange(len(key)), np.arange(len(key)), 1
    while len(open_ := open_[open_ + step < len(key)]):
        other = open_ + step
        open_ = open_[(key[open_] == key[other]) & (distances[other, 0] - distances[open_, 0] <= LINKED)]
        near = open_[(np.abs(distances[open_ + step] - distances[open_]) <= LINKED).all(1)]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= LINKED]
        _join_groups(group, near, near + step)
        step += 1
    linked = np.flatnonzero(group != np.arange(len(group)))
    return order[linked], order[group[linked]]


def near_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (a, b) between the doc_ids of ``nodes`` (distinct fingerprint, doc_id) that connect all within reach."""
    bits = bucket_bits(nodes.sparkSession)

    def link(table: pa.Table) -> pa.Table:
        prints, ids = (table.column(c).to_numpy() for c in ("fingerprint", "doc_id"))
        distances = np.frombuffer(b"".join(table.column("distances").to_pylist()), np.uint8).reshape(len(ids), -1)
        a, b = links_of_groups(table.column("key").to_numpy(), prints.view(np.uint64), distances)
        return pa.table({"a": ids[a], "b": ids[b]})

    found = None
    for parts in PARTS:
        keyed = _keyed(nodes, parts)
        crowded = None
        if parts != PARTS[-1]:
            crowded = stored(keyed.groupBy("key").count().where(F.col("count") > GROUP).select("key"), "crowded-parts")
            crowded = None if crowded.isEmpty() else small_side(crowded)
        rest = keyed if crowded is None else keyed.join(crowded, "key", "left_anti")
        bucket = F.shiftrightunsigned("key", BITS - bits).alias("bucket")
        links = stored(rest.groupBy(bucket).applyInArrow(link, "a bigint, b bigint").distinct(), "near-fingerprints")
        found = links if found is None else found.union(links)
        if crowded is None:
            return found
        members = keyed.join(crowded, "key", "left_semi").select("fingerprint", "doc_id").distinct()
        nodes = stored(members, "crowded-fingerprints")
    return found


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in LINKED bits or fewer, the document's own included. Words are runs of bytes other than ASCII white
    space, A-Z in lower case; a text of fewer than three words is one shingle. Texts that are null or without words
    have the fingerprint 0 and are linked like all others. Repeated rows and ids give a row each. Rows without
    an id take the component of their fingerprint but link nothing themselves. Other columns are
    ignored, and an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    prints = stored(fingerprints(docs), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = stored(nodes.where("first_id is not null"), "distinct-fingerprints")
    links = near_fingerprints(nodes.select("fingerprint", F.col("first_id").alias("doc_id")))
    groups = components(links).withColumnRenamed("node", "first_id")
    named = nodes.join(groups, "first_id", "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies by SimHash among all ``documents`` of a folder."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
