"""Write web pages as WARC archives, and index the archives by URL and capture time.

Pages with equal payloads are stored once: the one with the smallest id as a response, the others as
revisits that refer to it. Spark's text writer ends every record with the two line ends that the
format asks for, so archives commit like any other output.

The index is built by an external merge. Each archive is read once and gives one run of
captures, sorted by URL key and time and cut at common boundaries. All pieces between two
boundaries are merged by a loser tree, so the parts together are one globally ordered history of captures.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import small_side, stored
from tally.session import fresh_folder

ARCHIVE_BYTES = 32 << 20  # of payload in one archive, about
BOUNDARY_SAMPLE = 10_000  # captures whose keys choose the boundaries
FIRST_CAPTURE = 1_704_067_200  # 2024-01-01; pages without capture times are a second apart by id
END = "\r\n"

CAPTURE = (
    "url_key string, captured_at string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, archive string, byte_offset bigint, record_bytes bigint"
)
_COLUMNS = [c.split()[0] for c in CAPTURE.split(", ")]


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base32: every five hexadecimal digits are four of base 32."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, so that a site's pages stand together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _uri() -> Column:
    return F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\s<>]", "")


def _capture_time() -> Column:
    """ISO 8601 in UTC, whatever the session's time zone."""
    seconds = F.lit(FIRST_CAPTURE) + F.coalesce(F.col("page_id").cast("bigint"), F.lit(0))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    clock = [F.lpad(F.floor(F.pmod(seconds, F.lit(m)) / d).cast("string"), 2, "0") for m, d in ((86400, 3600), (3600, 60), (60, 1))]
    return F.concat(day.cast("string"), F.lit("T"), F.concat_ws(":", *clock), F.lit("Z"))


def write_archives(pages: DataFrame, out: str) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html) under ``out``."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"))
    pages = pages.withColumns({"digest": base32_sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    payloads = pages.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"), F.sum("size").alias("bytes"))
    payloads = stored(payloads, "payloads")
    n, total = payloads.agg(F.sum("n"), F.sum("bytes")).first()
    repeated = small_side(payloads.where("n > 1").select("digest", "original"))

    revisit = F.col("page_id") != F.col("original")
    uuid = lambda c: F.regexp_replace(F.md5(F.col(c).cast("string").cast("binary")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}"),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.col("size").cast("string")),
        F.lit(END),
    )
    revisits = F.concat(
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), uuid("original"), F.lit(">"))),
        field("Refers-To-Page", F.col("original").cast("string")),
    )
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.coalesce(uuid("page_id"), F.uuid()), F.lit(">"))),
        field("WARC-Date", _capture_time()),
        field("WARC-Target-URI", _uri()),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, revisits).otherwise(""),
        F.coalesce(field("Page", F.col("page_id").cast("string")), F.lit("")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", (F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(END),
        F.col("http"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    rows = pages.join(repeated, "digest", "left").withColumn("http", http).select(record.alias("value"))
    each = max(1, int(ARCHIVE_BYTES * (n or 1) / max(total or 0, 1)))
    rows.write.option("maxRecordsPerFile", each).text(out, lineSep=END + END)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split(END)[1:] if ": " in line)


def archive_records(data: memoryview, name: str) -> Iterator[tuple]:
    """Captures of one archive, in its order; checks the payload of every response."""
    data, at = bytes(data), 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:head])
        end = head + 4 + int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", head + 4, end) + 4
        size, digest = int(_fields(data[head + 4 : body - 4])["Content-Length"]), fields["WARC-Payload-Digest"][5:]
        if fields["WARC-Type"] == "response" and (
            end - body != size or base64.b32encode(hashlib.sha1(data[body:end]).digest()).decode() != digest
        ):
            raise ValueError(f"{name}: damaged record at byte {at}")
        page, original = (int(fields[k]) if k in fields else None for k in ("Page", "Refers-To-Page"))
        url = fields.get("WARC-Target-URI", "")
        yield url_key(url), fields["WARC-Date"], page, url, size, digest, fields["WARC-Type"], original, name, at, end + 4 - at
        at = end + 4


def merge_runs(runs: list[list], key=lambda x: x) -> Iterator:
    """Merge sorted runs with a loser tree: each step replays one path, a comparison a level."""
    k = len(runs)
    at = [0] * k
    # An ended run sorts after all others; run numbers settle ties.
    heads = [(False, key(run[0]), i) if run else (True, (), i) for i, run in enumerate(runs)]
    losers: list[int | None] = [None] * k  # of the match at each inner node; the winner is at 0

    def replay(i: int) -> None:
        node = (i + k) // 2
        while node:
            other = losers[node]
            if other is None:
                losers[node] = i
                return
            if heads[other] < heads[i]:
                losers[node], i = i, other
            node //= 2
        losers[0] = i

    for i in range(k):
        replay(i)
    while k and not heads[losers[0]][0]:
        i = losers[0]
        yield runs[i][at[i]]
        at[i] += 1
        heads[i] = (False, key(runs[i][at[i]]), i) if at[i] < len(runs[i]) else (True, (), i)
        replay(i)


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2], capture[8], capture[9]


def capture_index(spark: SparkSession, archives: str, pages: DataFrame) -> DataFrame:
    """All captures under ``archives``, ordered by ``part`` and ``place`` over URL key and time.

    ``pages`` (page_id, url) is what the boundaries of the parts are chosen from.
    """
    sample = pages.select(_uri().alias("url"), _capture_time().alias("time"), F.col("page_id").cast("bigint"))
    # Thinned before it is ordered, as every task sends up to a whole sample to the driver.
    share = 2 * BOUNDARY_SAMPLE / max(pages.count(), 1)
    sample = sample.where("page_id is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < share * (1 << 30))
    sample = sample.orderBy(F.xxhash64("page_id"), "page_id").limit(BOUNDARY_SAMPLE).collect()
    keys = sorted((url_key(r[0]), r[1], r[2]) for r in sample)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, len(keys)))
    cuts = [keys[len(keys) * i // parts] for i in range(1, parts)]

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                run = sorted(archive_records(memoryview(content.as_buffer()), path.as_py().rsplit("/", 1)[-1]), key=_order)
                places = [_order(c)[:3] for c in run]
                ends = [0, *(bisect_left(places, cut) for cut in cuts), len(run)]
                pieces = [(i, run[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                captures = [[dict(zip(_COLUMNS, c)) for c in piece] for _, piece in pieces]
                yield pa.record_batch(
                    [pa.array([i for i, _ in pieces], pa.int32()), pa.array(captures, pa.list_(_STRUCT))], ["part", "run"]
                )

    def merge(table: pa.Table) -> pa.Table:
        runs = [[tuple(c.values()) for c in run] for run in table.column("run").to_pylist()]
        rows = [dict(zip(_COLUMNS, c)) for c in merge_runs(runs, _order)]
        merged = pa.Table.from_pylist(rows, pa.schema(list(_STRUCT)))
        place = pa.array(range(len(rows)), pa.int64())
        return merged.append_column("part", pa.array([table.column("part")[0].as_py()] * len(rows), pa.int32())).append_column("place", place)

    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    runs = files.mapInArrow(sort_runs, f"part int, run array<struct<{CAPTURE.replace(' ', ':').replace(',:', ', ')}>>")
    return runs.groupBy("part").applyInArrow(merge, f"{CAPTURE}, part int, place bigint")


_STRUCT = pa.struct([(c.split()[0], pa.int64() if c.endswith("bigint") else pa.string()) for c in CAPTURE.split(", ")])


def archive_pages(pages: DataFrame, out: str) -> DataFrame:
    """Write ``pages`` as archives under ``out``, read them back and return the index of captures.

    A row per page: page_id, payload_bytes, payload_digest, record_type, refers_to, then url,
    url_key, captured_at, archive, byte_offset, record_bytes, and the capture's part and place in the
    global order. Null html is an empty payload. A page without an id is a response of its own;
    rows that repeat an id and payload are responses each. No pages give no archives and no rows.
    """
    write_archives(pages, out)
    index = capture_index(pages.sparkSession, out, pages)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *(c for c in index.columns if c not in first))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` of a folder in a new folder of the shared storage."""
    return archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), fresh_folder(spark, "archives"))
