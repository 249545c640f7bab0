"""Write token sequences in training order, in shards of fixed-size records.

Texts become token ids, each text followed by an end token, and are cut into sequences of equal length.
A keyed Feistel permutation gives every sequence its slot in the training order; walking its
cycles keeps slots below the number of sequences. Slot s is record ``s % SHARD`` of shard
``s // SHARD``: a reader that stops at any slot goes on from there with one seek.

A record is the sequence's ids, little-endian, and a newline. Spark's text writer commits the
shards, so retried tasks leave no halves, on any storage that Spark can write.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import small_batches, stored
from tally.llm.words import TextSlice, mix, text_slices
from tally.session import fresh_folder

SEQUENCE = 2048  # tokens
SHARD = 4096  # sequences
ROUNDS = 6
SLICE_BYTES = 2 << 20  # of text whose pieces are encoded together
SEQUENCES = "part bigint, number bigint, doc_ids array<bigint>"

#: How the rank files of byte-level BPE vocabularies cut a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """Token ids of texts as 16-bit bytes.

    ``ranks`` is the content of a rank file (base64 token and rank a line). The end token is the
    first free id.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.end = max(table.values()) + 1
        if self.end >= 1 << 16:
            raise ValueError("ids of more than 16 bits are not supported")
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens={})
        self.n_bytes = np.zeros(self.end, np.int64)
        self.n_bytes[list(table.values())] = [len(token) for token in table]

    def ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text.decode()), "<u2")

    def encode(self, part: TextSlice) -> list[bytes]:
        """The ids of every text of an exact slice, each the same as of the text by itself.

        Unless two spaces follow each other, a space always opens a new piece of the text. So each
        distinct piece of the slice is encoded once, all of them joined, and the ids are cut where pieces end.
        What stands before a text's first space, and texts with runs of spaces, are encoded by themselves.
        """
        data, offsets = part.data, part.offsets
        raw = data.tobytes()
        space = data == 32
        start = np.flatnonzero(space)
        stop = np.minimum(np.append(start[1:], len(data)), offsets[np.searchsorted(offsets, start, "right")])
        if not len(start):
            return [self.ids(raw[a:b]).tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        _, one, which = np.unique(part.hashes(start, stop), return_index=True, return_inverse=True)
        size = (stop - start)[one]
        ends = np.cumsum(size)
        new = self.ids(data[np.arange(ends[-1]) + np.repeat(start[one] - ends + size, size)].tobytes())
        cuts = np.concatenate(([0], np.searchsorted(np.cumsum(self.n_bytes[new]), ends) + 1))
        count = np.diff(cuts)[which]
        ends = np.cumsum(count)
        ids = new[np.arange(ends[-1]) + np.repeat(cuts[which] - ends + count, count)].tobytes()
        ends = np.concatenate(([0], 2 * ends))

        double = np.flatnonzero(space[1:] & space[:-1])
        whole = set((np.searchsorted(offsets, double, "right") - 1).tolist())
        first = np.searchsorted(start, offsets)
        head = np.minimum(np.append(start, len(data))[first[:-1]], offsets[1:])
        texts = zip(offsets[:-1].tolist(), offsets[1:].tolist(), head.tolist(), ends[first[:-1]].tolist(), ends[first[1:]].tolist())
        return [
            self.ids(raw[a:b]).tobytes() if i in whole else self.ids(raw[a:h]).tobytes() + ids[x:y]
            for i, (a, b, h, x, y) in enumerate(texts)
        ]


def slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 .. n-1 that depends on ``key``, evaluated at ``index``."""
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    value = index.astype(np.uint64)
    out = np.arange(len(value))
    while len(out):
        left, right = value[out] >> half, value[out] & low
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(right ^ mix(np.full(1, key + i, np.uint64))) & low)
        value[out] = left << half | right
        out = out[value[out] >= n]
    return value.astype(np.int64)


def token_sequences(
    docs: DataFrame, ranks: bytes, length: int = SEQUENCE, place: Callable | None = None, schema: str = SEQUENCES
) -> DataFrame:
    """(part, number, doc_ids): the texts of each partition, joined and cut.

    The last sequence of a partition is filled up with end tokens. With ``place``, which gets the batches with
    a further column ids, the result is what it makes of them, in ``schema``. It runs in the worker that encodes: one
    of its own would hold as much memory again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks)
        end, size = np.array([tokenizer.end], "<u2").tobytes(), 2 * length
        held, owners, number, part = b"", [], 0, 0

        def cut(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "number", "doc_ids", "ids"])

        rows: list[tuple] = []
        for texts in text_slices(batches, size_bytes=SLICE_BYTES, exact=True):
            encoded = tokenizer.encode(texts)
            part = texts.rows.column("part")[0].as_py()
            for doc_id, ids in zip(texts.rows.column("doc_id").to_pylist(), encoded):
                held += ids + end
                owners.append(doc_id)
                at = 0
                while len(held) - at >= size:
                    rows.append((part, number, owners, held[at : at + size] if place else None))
                    at += size
                    number += 1
                    owners = [doc_id] if len(held) > at else []
                held = held[at:]
                if len(rows) >= 512:
                    yield cut(rows)
                    rows = []
        if held:
            rows.append((part, number, owners, held + end * ((size - len(held)) // 2) if place else None))
        if rows:
            yield cut(rows)

    docs = docs.select(F.spark_partition_id().cast("bigint").alias("part"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    finish = place or (lambda batches: (b.select(["part", "number", "doc_ids"]) for b in batches))
    return docs.mapInArrow(lambda batches: finish(run(batches)), schema)


def write_training_order(docs: DataFrame, out: str, ranks: bytes, key: int = 0, length: int = SEQUENCE) -> DataFrame:
    """Write the shards under ``out`` and return where every sequence is.

    Texts are encoded twice, first to count the sequences, which takes less than keeping them would.
    So ``docs`` must give the same rows in the same partitions again, as files do.

    Columns: slot, shard, byte_offset (in the shard's file) and doc_ids (the documents that the sequence
    has tokens of, in order). Null and empty texts are one end token. Repeated rows are written as
    often as they occur; other columns are ignored. No rows make no shards.
    """
    small_batches(docs.sparkSession)
    sequences = stored(token_sequences(docs, ranks, length), "sequences")
    parts = sequences.groupBy("part").count().orderBy("part").collect()
    first = dict(zip([p[0] for p in parts], np.cumsum([0, *(p[1] for p in parts)]).tolist()))
    n = sum(p[1] for p in parts)
    stride = 2 * length + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, number = batch.column("part").to_numpy(), batch.column("number").to_numpy()
            slot = slots(np.array([first[p] for p in part.tolist()], np.int64) + number, n, key)
            yield pa.record_batch({"slot": slot, batch.schema.names[-1]: batch.columns[-1]})

    if n:
        records = token_sequences(docs, ranks, length, place, "slot bigint, ids binary")
        records = records.withColumn("shard", F.floor(F.col("slot") / SHARD).cast("int"))
        records.repartitionById(-(-n // SHARD), "shard").sortWithinPartitions("shard", "slot").select(
            "shard", F.col("ids").cast("string")
        ).write.partitionBy("shard").text(out, lineSep="\n")
    where = sequences.select("part", "number", "doc_ids").mapInArrow(place, "slot bigint, doc_ids array<bigint>")
    return where.select(
        "slot",
        F.floor(F.col("slot") / SHARD).cast("int").alias("shard"),
        (F.col("slot") % SHARD * stride).alias("byte_offset"),
        "doc_ids",
    )


def read_training_order(spark: SparkSession, folder: str, length: int = SEQUENCE) -> DataFrame:
    """(slot, ids) of all sequences under ``folder``, one shard at a time in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = np.dtype([("ids", "<u2", length), ("end", "u1")])
        for batch in batches:
            for shard, content in zip(batch.column("shard"), batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), record)["ids"].astype(np.int32)
                slot = shard.as_py() * SHARD + np.arange(len(ids), dtype=np.int64)
                yield pa.record_batch([pa.array(slot), pa.array(list(ids), pa.list_(pa.int32()))], ["slot", "ids"])

    files = spark.read.format("binaryFile").load(folder).select(F.col("shard").cast("bigint"), "content")
    return files.mapInArrow(run, "slot bigint, ids array<int>")


def vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file; by default the 50,000-token one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def training_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` of a folder in training order, in a new folder of the shared storage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return write_training_order(docs, fresh_folder(spark, "training-order"), vocabulary())
