"""Web archives of page captures, with a merged index of capture histories.

Captures are written as WARC 1.1 records.  A payload that was archived before
becomes a ``revisit`` record that refers to the first capture.  Reading an
archive yields its index lines, sorted by URL key and time.  These sorted runs
are exchanged by key range and merged by a loser tree, so the index of all
archives together lists the history of every URL in order.
"""

from __future__ import annotations

import gzip
import hashlib
import os
from bisect import bisect_left
from itertools import batched, pairwise
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import partitions
from tickflow.llm.runs import encode_run, merge_runs
from tickflow.session import run_folder

#: Payloads below this many bytes are always stored again.
LEAST_SHARED = 100

#: Tasks that the pages of one payload are dealt over.
SHARES = 32

#: Uncompressed bytes that an archive file holds on average at most; a reader keeps one file in memory.
FILE_BYTES = 64 << 20

#: Index lines that are turned into rows at a time.
LINES = 10_000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str) -> str:
    """A URL's sort key: host labels from the right, then path and query; ``-`` where there is no URL."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return quote(url, safe="")
    if not host:
        return quote(url.strip(), safe="") or "-"
    rest = (parts.path or "/") + ("?" + parts.query if parts.query else "")
    return quote(",".join(reversed(host.split("."))) + ")" + rest, safe="/?=&,():;%+@!$*'~.-_").lower()


def utc_time(time: Column) -> Column:
    """A timestamp as WARC writes it, in UTC whatever the session's time zone."""
    second = F.pmod(F.unix_seconds(time), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")).cast("string"), F.lit("T"), clock, F.lit("Z"))


def stored_before(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``first_id`` of every page whose payload a page with a smaller id holds too.

    Only ids and digests are compared, and the pages of one payload are dealt over
    ``SHARES`` tasks, so a payload with a third of all pages fills none.
    """
    narrow = pages.where(F.col("bytes") >= LEAST_SHARED).select("page_id", "digest").distinct()
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    first = first.select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    return (narrow.withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(SHARES)).cast("int")).join(first, ["digest", "share"])
            .where("first_id < page_id").select("page_id", "digest", "first_id"))


def records(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``, ``captured_at``) as the text of one WARC record each."""
    pages = (pages.select("page_id", "url", "captured_at", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
             .withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
             .withColumn("bytes", F.octet_length("payload")))
    pages = pages.join(stored_before(pages), ["page_id", "digest"], "left").withColumn("again", F.col("first_id").isNotNull())
    block = F.concat(F.lit(_HTTP), F.when(F.col("again"), "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7f]", "%20")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), utc_time(F.col("captured_at"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), "bytes"),
        F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first_id", F.lit(">"))),
        F.when(F.col("again"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit("\r\n"))
    return pages.select(F.concat(header, block).alias("value"))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the captures as compressed WARC files of about ``file_bytes`` uncompressed bytes at most.

    The captures of a file are dealt by a hash, so files with the same number of
    them are about equally large.
    """
    mean = pages.agg(F.avg(F.coalesce(F.octet_length(F.col("html").cast("string")), F.lit(0)))).first()[0] or 0
    (records(pages).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(file_bytes / (mean + 600)))).text(folder))


def read_records(data: bytes):
    """``(offset, headers, block)`` of every record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield at, headers, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def index_lines(name: str, data: bytes) -> list[tuple[bytes, int]]:
    """Sorted index lines of one archive, each with its page id; payload digests are verified."""
    found = []
    for offset, headers, block in read_records(data):
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if headers["WARC-Type"] == "response" and hashlib.sha256(block[block.index(b"\r\n\r\n") + 4:]).hexdigest() != digest:
            raise ValueError(f"{name} is damaged at byte {offset}")
        page, refers = (headers.get(h, "").removeprefix("<urn:page:").removesuffix(">") or "-" for h in ("WARC-Record-ID", "WARC-Refers-To"))
        date = headers.get("WARC-Date", "-")
        line = " ".join([url_key(headers.get("WARC-Target-URI", "")), date, headers["WARC-Type"], digest,
                         headers["X-Payload-Length"], refers, name, str(offset)])
        found.append((line.encode(), int(page)))
    return sorted(found)


INDEX = pa.schema([
    ("part", pa.int32()), ("place", pa.int64()), ("page_id", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.string()),
    ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
    ("archive", pa.string()), ("offset", pa.int64())])


def merged_index(pages: DataFrame, folder: str) -> DataFrame:
    """One row per capture in the archives under ``folder``, merged by URL key and time.

    ``part`` and ``place`` give the global order.  ``pages`` only serves to
    choose evenly filled key ranges, from a sample of ten URLs a range.
    """
    spark = pages.sparkSession
    ranges = partitions(spark)
    sample = pages.select("url", "captured_at").sample(min(1.0, 20 * ranges / max(1, pages.count())), 1)
    keys = sorted(f"{url_key(r.url or '')} {r.at}".encode() for r in
                  sample.select("url", utc_time(F.col("captured_at")).alias("at")).collect())
    borders = spark.sparkContext.broadcast(sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else [])

    def runs(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines = index_lines(os.path.basename(path), gzip.decompress(content.as_buffer()))
                keys = [k for k, _ in lines]
                cuts = [0, *(bisect_left(keys, b) for b in borders.value), len(keys)]
                parts = [(i, encode_run(keys[a:b], [v for _, v in lines[a:b]])) for i, (a, b) in enumerate(pairwise(cuts)) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())],
                                                 names=["part", "run"])

    def rows_of(part: int, start: int, lines: list[tuple[bytes, int]]) -> pa.RecordBatch:
        urls, dates, kinds, digests, sizes, refers, names, offsets = zip(*(line.decode().split(" ") for line, _ in lines))
        columns = [[part] * len(lines), range(start, start + len(lines)), [page for _, page in lines], urls, dates, kinds, digests,
                   map(int, sizes), (None if r == "-" else int(r) for r in refers), names, map(int, offsets)]
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, INDEX)], schema=INDEX)

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        merged = ((line, page) for _, line, page in merge_runs(table.column("run").to_pylist()))
        return pa.Table.from_batches([rows_of(key[0].as_py(), i * LINES, list(lines)) for i, lines in enumerate(batched(merged, LINES))], INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(runs, "part int, run binary").groupBy("part").applyInArrow(
        merge, "part int, place long, page_id long, url_key string, captured_at string, record_type string, "
               "payload_digest string, payload_bytes long, refers_to long, archive string, offset long")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives under ``folder`` and return the merged index read back from them.

    Without ``folder`` the archives go to a new folder under
    ``spark.checkpoint.dir``.  A null page counts as empty, a null URL sorts as
    ``-``.  Of equal payloads of 100 bytes or more only the capture with the
    smallest ``page_id`` is stored; the others refer to it.  A repeated row is a
    capture of its own, of the same type as the first.  Other columns are ignored.
    """
    folder = folder or run_folder(pages.sparkSession, "web_archive")
    write_archives(pages, folder)
    return merged_index(pages, folder)
