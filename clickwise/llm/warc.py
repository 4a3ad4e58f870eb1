"""Web archives with a two-level capture index, and readers that go through it.

Records are written in the order in which they arrive, and only their index lines are sorted: by the
URL with its host reversed (``com,example,shop)/cart``). So page texts are shuffled once, to find equal
ones. The files lie on shared storage:

* ``<archive>.warc.gz``: a gzip member per record, so any record can be read alone;
* ``<shard>.cdx.gz``: index lines ``key page_id archive offset length``, compressed in blocks;
* ``<shard>.idx``: the sparse directory, with each block's first key and place.

``shards.json`` lists the shards and their first keys, one small row each. A lookup searches that
list, then one directory, then one block by bisection, and reads just the record's bytes. Archives that
a lost task left behind are in no index line, so nobody reads them.

Of captures with equal payloads of a minimum size, the one with the largest page id is stored in
full; the others are revisit records that name it. A null page text is an empty payload and a null
URL an empty one; rows without a page id are stored, and read back, without one. Repeated rows are
stored as often as they come; if the largest id is repeated, each of its rows is stored in full.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.shared_files import reader, writing
from clickwise.session import discard, materialize, scratch_path

BLOCK_LINES = 1000
CAPTURED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "key string, page_id long, archive string, offset long, size long"
LINE_NAMES = [column.split()[0] for column in LINE.split(", ")]
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def capture_key(url: Column) -> Column:
    """The URL without its scheme, host labels reversed; bytes that would break a line are escaped."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"(?s)^(?:.*?://)?([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^(?:.*?://)?[^/?#]*(.*)$", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.replace(F.replace(F.replace(key, F.lit(" "), F.lit("%20")), F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D"))


def _member(content: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(content) + packer.flush()


def _record(page_id: int | None, url: str, payload: bytes, original: int | None) -> bytes:
    """A WARC record; original is the page that holds an equal payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    safe = url.replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Target-URI: {safe}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of a record, with those of the HTTP response under ``http-`` names, and its payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers | {f"http-{k}": v for k, v in (x.split(": ", 1) for x in http.decode().split("\r\n")[1:])}, payload


def _page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``original``: the page that keeps the payload, null where the row itself does."""
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    marked = rows.join(shared.where("n > 1").drop("n"), "sha1", "left")
    return marked.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("original"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Archive (page_id, url, html) rows where they lie, then sort and store their index lines."""

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, at = uuid.uuid4().hex, 0
        with writing(folder, f"{archive}.warc.gz") as out:
            for batch in batches:
                places = []
                for page_id, url, payload, original in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "original"))):
                    packed = _member(_record(page_id.as_py(), url.as_py(), payload.as_py(), original.as_py()))
                    out.write(packed)
                    places.append((at, len(packed)))
                    at += len(packed)
                if places:
                    offsets, sizes = (pa.array(column, pa.int64()) for column in zip(*places))
                    names = pa.array([archive] * len(places))
                    yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("page_id"), names, offsets, sizes], names=LINE_NAMES)

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, indexed, first, block, directory = uuid.uuid4().hex, 0, None, [], []
        with writing(folder, f"{shard}.cdx.gz") as index:

            def close_block() -> None:
                nonlocal indexed
                packed = _member("".join(block).encode())
                index.write(packed)
                directory.append(f"{block[0].split(' ', 1)[0]} {indexed} {len(packed)}\n")
                indexed += len(packed)
                block.clear()

            for batch in batches:
                for line in zip(*(column.to_pylist() for column in batch.columns)):
                    first = line[0] if first is None else first
                    block.append(" ".join(map(str, line)) + "\n")
                    if len(block) == BLOCK_LINES:
                        close_block()
            if block:
                close_block()
        with writing(folder, f"{shard}.idx") as out:
            out.write("".join(directory).encode())
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"shard": shard, "first_key": first, "blocks": len(directory)}])

    keyed = mark_revisits(pages, least_bytes).withColumn("key", capture_key(F.col("url")))
    # Stored before the sort, which reads its input twice and would write every archive twice.
    lines = materialize(keyed.mapInArrow(write_records, LINE))
    ordered = lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    shards = ordered.mapInArrow(write_index, "shard string, first_key string, blocks long").collect()
    discard(lines)
    listed = sorted((row.asDict() for row in shards), key=lambda s: s["first_key"].encode())
    with writing(folder, "shards.json") as out:
        out.write(json.dumps(listed).encode())


def _shards(folder: str) -> list[dict]:
    with reader(folder, "shards.json") as content:
        return json.loads(content.read())


def _directory(folder: str, shard: str) -> list[tuple[bytes, int, int]]:
    with reader(folder, f"{shard}.idx") as content:
        lines = (line.split(b" ") for line in content.read().splitlines())
        return [(key, int(offset), int(length)) for key, offset, length in lines]


def _block(folder: str, shard: str, offset: int, length: int) -> list[list[bytes]]:
    with reader(folder, f"{shard}.cdx.gz") as content:
        return [x.split(b" ") for x in zlib.decompress(content.read_at(length, offset), wbits=31).split(b"\n")[:-1]]


def _capture(archive: pa.NativeFile, offset: int, size: int) -> tuple[dict[str, str], bytes]:
    return parse_record(zlib.decompress(archive.read_at(size, offset), wbits=31))


def look_up(folder: str, key: str) -> list[tuple[dict[str, str], bytes]]:
    """All captures with this capture key, as headers and payload."""
    wanted, found = key.encode(), []
    shards = _shards(folder)
    firsts = [shard["first_key"].encode() for shard in shards]
    for shard in shards[max(bisect.bisect_left(firsts, wanted) - 1, 0) : bisect.bisect_right(firsts, wanted)]:
        directory = _directory(folder, shard["shard"])
        keys = [entry[0] for entry in directory]
        for _, offset, length in directory[max(bisect.bisect_left(keys, wanted) - 1, 0) : bisect.bisect_right(keys, wanted)]:
            lines = _block(folder, shard["shard"], offset, length)
            low = bisect.bisect_left(lines, wanted, key=lambda line: line[0])
            high = bisect.bisect_right(lines, wanted, key=lambda line: line[0])
            for _, _, archive, at, size in lines[low:high]:
                with reader(folder, f"{archive.decode()}.warc.gz") as content:
                    found.append(_capture(content, int(at), int(size)))
    return found


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture that the index lists, each archive read from front to back."""

    def read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (value.as_py() for batch in batches for value in batch.column("shard")):
            for _, offset, length in _directory(folder, shard):
                places = [(archive.decode(), int(at), int(size)) for _, _, archive, at, size in _block(folder, shard, offset, length)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*places)], names=["archive", "at", "size"])

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as opened:
            current, content = None, None
            for batch in batches:
                rows = []
                for archive, at, size in zip(*(column.to_pylist() for column in batch.columns)):
                    if archive != current:
                        opened.close()
                        current, content = archive, opened.enter_context(reader(folder, f"{archive}.warc.gz"))
                    headers, payload = _capture(content, at, size)
                    whole = headers["WARC-Type"] == "response"
                    stored = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != stored:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {archive}")
                    length = len(payload) if whole else int(headers["http-Content-Length"])
                    original = _page_number(headers.get("WARC-Refers-To"))
                    rows.append((_page_number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], length, stored, headers["WARC-Type"], original))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = [column.split()[0] for column in RECORD.split(", ")]
    kinds = [pa.int64() if column.endswith("long") else pa.string() for column in RECORD.split(", ")]
    shards = spark.createDataFrame([(shard["shard"],) for shard in _shards(folder)], "shard string")
    places = shards.mapInArrow(read_index, "archive string, at long, size long")
    # Index lines say little about the work behind them, so the number of tasks isn't left to their size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(parts, "archive", "at").sortWithinPartitions("archive", "at").mapInArrow(read_records, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages on shared storage and report the records as read back."""
    folder = scratch_path(spark, "web-archive")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
