"""Web archives (WARC): writing with deduplicated payloads, and reading that survives damage.

Every record is a gzip member of its own. The reader checks each record: the
member must unpack, the version line, lengths and digest must be right. After a
failed check it looks for the next place where a member or an uncompressed version
line starts a sound record, goes on from there and reports the bytes between as a
gap, so one bad spot costs only the records it touches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.session import new_work_path

VERSION = b"WARC/1.1"
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d+\r\n")
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_END = b"\r\n\r\n"
_HEADER_END = re.compile(_END)
_PREFIX = 1 << 16


class Record(NamedTuple):
    """A record, or a gap if ``problem`` is set; ``offset`` and ``length`` are bytes of the archive."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes
    problem: str | None


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items()), b"Content-Length: %d" % len(block)]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(lines) + _END + block + _END) + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {k.strip().decode("utf-8", "replace").lower(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _read_plain(data: bytes | memoryview, at: int) -> tuple[int, dict[str, str], bytes]:
    """Where the record at ``at`` ends, its headers and block; ValueError if a check fails."""
    version = _VERSION_LINE.match(data, at)
    cut = version and _HEADER_END.search(data, version.end() - 2)
    if not cut:
        raise ValueError("no version line or header")
    lines = bytes(data[version.end(): cut.start()]).split(b"\r\n")
    if not all(b":" in line or line[:1].isspace() for line in lines) or sum(x.lower().startswith(b"warc-type:") for x in lines) != 1:
        raise ValueError("broken header")
    headers = _headers(b"\r\n".join(lines))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = cut.end()
    end = start + int(headers["content-length"])
    if bytes(data[end: end + 4]) != _END:
        raise ValueError("record does not end where its length says")
    block = bytes(data[start:end])
    if headers.get("warc-block-digest", sha1_label(block)) != sha1_label(block):
        raise ValueError("wrong digest")
    return end + 4, headers, block


def _read_at(data: memoryview, at: int) -> tuple[int, dict[str, str], bytes]:
    if data[at: at + 3] != _MEMBER:
        return _read_plain(data, at)
    unpacker = zlib.decompressobj(31)
    try:
        plain, fed = [], at
        while not unpacker.eof and fed < len(data):
            plain.append(unpacker.decompress(data[fed: fed + _PREFIX]))
            fed += _PREFIX
            if len(plain) == 1 and not plain[0].startswith(b"WARC/"):
                raise ValueError("member holds no record")
    except zlib.error as e:
        raise ValueError(f"member does not unpack ({str(e).partition(':')[0]})") from None
    if not unpacker.eof:
        raise ValueError("member is cut off")
    whole = b"".join(plain)
    end, headers, block = _read_plain(whole, 0)
    if end != len(whole):
        raise ValueError("member holds more than a record")
    return min(fed, len(data)) - len(unpacker.unused_data), headers, block


def salvage(archive: bytes) -> Iterator[Record]:
    """All sound records of an archive in order, and a gap for every stretch between them."""
    data, at, bad_from, problem = memoryview(archive), 0, None, ""
    while at < len(data):
        try:
            end, headers, block = _read_at(data, at)
        except ValueError as e:
            if bad_from is None:
                bad_from, problem = at, str(e)
            following = _START.search(archive, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad_from is not None:
            yield Record(bad_from, at - bad_from, {}, b"", problem)
            bad_from = None
        yield Record(at, end - at, headers, block, None)
        at = end
    if bad_from is not None:
        yield Record(bad_from, len(data) - bad_from, {}, b"", problem)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``.

    Columns: ``path``, ``offset``, ``length``, ``headers`` (lower-case names),
    ``block`` and ``problem``, which is null for records and says for a gap what
    failed first. A task holds one archive at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                waiting: list[Record] = []
                for record in salvage(content.as_py()):
                    waiting.append(record)
                    if sum(len(x.block) for x in waiting[-1:]) > _PREFIX or len(waiting) == 500:
                        yield _batch(name, waiting, kind)
                        waiting = []
                if waiting:
                    yield _batch(name, waiting, kind)

    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")
            .mapInArrow(run, "path string, offset long, length long, headers map<string,string>, block binary, problem string"))


def _batch(name: str, records: list[Record], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(records)), pa.array([r.offset for r in records]), pa.array([r.length for r in records]),
         pa.array([list(r.headers.items()) for r in records], kind), pa.array([r.block for r in records], pa.binary()),
         pa.array([r.problem for r in records], pa.string())], ["path", "offset", "length", "headers", "block", "problem"])


def _records(page: int, url: str | None, html: bytes, response: int | None) -> bytes:
    """A page's record: a response, or a revisit that leaves out the payload and names where it is."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http if response is not None else http + html
    headers = {"WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>",
               "WARC-Target-URI": re.sub(r"\s", "%20", url or ""), "Content-Type": "application/http; msgtype=response",
               "WARC-Block-Digest": sha1_label(block), "WARC-Payload-Digest": sha1_label(html)}
    if response is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{response}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return write_record(headers, block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 1000, archive_bytes: int = 16 << 20) -> DataFrame:
    """Writes a record for every page under ``path`` and returns the archives' names and record counts.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id keeps it and the others refer to it. A null html is an empty payload.
    A task writes archives of about ``archive_bytes`` to a folder of its own and
    moves it to its final name when all are complete, so a repeated or lost task
    leaves no half-written archive there.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("html")).withColumn(
        "digest", F.when(F.octet_length("html") >= least_bytes, F.unhex(F.sha1("html"))))
    responses = (own.filter("digest is not null").groupBy("digest").agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("copies"))
                 .filter("copies > 1").drop("copies"))
    target = fs.FileSystem.from_uri(path)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, _ = fs.FileSystem.from_uri(path)
        final = f"{target}/part-{task.partitionId():06d}"
        started = f"{target}/_started/{task.partitionId():06d}-{task.taskAttemptId()}"
        names, counts, out, written = [], [], None, 0
        for batch in batches:
            for page, url, html, response in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    files.create_dir(started)
                    names.append(f"{len(names):05d}.warc.gz")
                    counts.append(0)
                    out, written = files.open_output_stream(f"{started}/{names[-1]}", compression=None), 0
                record = _records(page, url, html, response)
                out.write(record)
                written += len(record)
                counts[-1] += 1
                if written >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        if names and files.get_file_info(final).type == fs.FileType.NotFound:
            files.move(started, final)
        yield pa.RecordBatch.from_arrays([pa.array([f"{final}/{n}" for n in names], pa.string()), pa.array(counts, pa.int64())], ["archive", "records"])

    return (own.join(responses, "digest", "left").select("id", "url", "html", F.when(F.col("response") != F.col("id"), F.col("response")).alias("response"))
            .mapInArrow(run, "archive string, records long"))


def archive_pages(pages: DataFrame, path: str | None = None, **columns: str) -> DataFrame:
    """Writes the pages as archives, reads these back and returns a row for each page's record.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1), both
    of the full payload, ``record_type`` and ``refers_to``. ``path`` must be new; by
    default it lies in the shared folder.
    """
    spark = pages.sparkSession
    path = path or new_work_path(spark, "archives")
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    if not write_archives(pages, path, **columns).agg(F.sum("records")).first()[0]:
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pairs, block in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                headers, block = dict(pairs), block.as_py()
                cut = block.index(_END)
                http = _headers(block[:cut])
                refers = headers.get("warc-refers-to")
                digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                rows.append((int(headers["warc-record-id"][10:-1]), int(http["content-length"]), digest,
                             headers["warc-type"], refers and int(refers[10:-1])))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (read_archives(spark, f"{path}/part-*").filter("problem is null").select("headers", "block")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))
