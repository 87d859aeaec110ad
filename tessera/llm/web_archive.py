"""Web archives (WARC) with a two-level capture index.

Pages are written as gzipped records, one member each, into archive files of bounded size.
Pages with equal payloads share one response record; the others become revisit records that
refer to it. The index sorts captures by reversed-host key into compressed blocks. A sparse
directory holds the first and last key of each block, in one file for each part of the index:
a lookup binary-searches the directory, then the block, and reads only the ranges of the
archives that it names. The driver sees nothing but the key range of each part.

Archives and directory files are written and read by tasks through ``pyarrow.fs``, which knows local paths and
the common object stores and file systems. A task that runs twice leaves a file that no
index entry names.

Null payloads count as empty and null URLs as an empty key. Of repeated rows with the
smallest id, each is a response. Rows without an id revisit others but are never revisited.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path, ship_package
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

ARCHIVE_BYTES = 64_000_000
BLOCK_LINES = 1_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, page_id long, file string, offset long, length long"


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder; Spark's names for S3 addresses are accepted."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def capture_key(url: str | None) -> str:
    """Sort key of a URL: its host reversed, then the rest, as in ``org,example,www)/path``."""
    rest = re.sub(r"^[A-Za-z][\w+.-]*://", "", url or "")
    host = re.match(r"[^/?#]*", rest)[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):] if rest else ""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a record; raises ``ValueError`` if a response's payload doesn't have its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        found = re.search(r"-?\d+", fields.get(name, ""))
        return int(found[0]) if found else None

    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) as archives below ``folder``; gives the captures (key, page_id, file, offset, length).

    Payloads of fewer than ``least_bytes`` bytes are never revisits.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    first = rows.filter("page_id is not null").groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", F.encode("html", "UTF-8").alias("html"), "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root)
        out = None
        for batch in batches:
            found = []
            for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                revisit = first is not None and first != page_id and len(html) >= least_bytes
                data = gzip.compress(record(page_id, url, html, first, revisit, date), mtime=0)
                found.append((capture_key(url), page_id, name, out.tell(), len(data)))
                out.write(data)
            yield _batch(found, ["key", "page_id", "file", "offset", "length"], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])
        if out:
            out.close()

    return write_table(rows.mapInArrow(run, CAPTURE), scratch_path(spark, "captures"))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def build_index(captures: DataFrame) -> DataFrame:
    """(part, block, first, last, lines): captures in key order, compressed in blocks of ``BLOCK_LINES``.

    A key with very many captures spreads over blocks and partitions, since ids break its ties.
    ``part`` is the address of the directory file of the partition that holds the block.
    """
    spark = captures.sparkSession
    folder = scratch_path(spark, "capture-directory")
    names, kinds = ["part", "block", "first", "last", "lines"], [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        directory: list[tuple] = []
        part = f"{folder}/{uuid.uuid4().hex}.arrow"

        def packed(lines: list[tuple]) -> tuple:
            text = "\n".join("\t".join([k.encode("unicode_escape").decode(), *map(str, rest)]) for k, *rest in lines)
            directory.append((uuid.uuid4().hex, lines[0][0], lines[-1][0]))
            return part, *directory[-1], zlib.compress(text.encode())

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            full = len(held) // BLOCK_LINES * BLOCK_LINES
            yield _batch([packed(held[i:i + BLOCK_LINES]) for i in range(0, full, BLOCK_LINES)], names, kinds)
            held = held[full:]
        if held:
            yield _batch([packed(held)], names, kinds)
        if directory:
            store, root = open_folder(folder)
            store.create_dir(root)
            table = _batch(directory, names[1:4], kinds[1:4])
            with store.open_output_stream(f"{root}/{part.rsplit('/', 1)[1]}") as out, pa.ipc.new_file(out, table.schema) as file:
                file.write_batch(table)

    ordered = captures.select("key", "page_id", "file", "offset", "length").orderBy("key", "page_id", "file", "offset")
    return write_table(ordered.mapInArrow(run, "part string, block string, first string, last string, lines binary"), scratch_path(spark, "capture-index"))


def _touched(firsts: list[str], lasts: list[str], key: str) -> range:
    """Numbers of the ranges, sorted and at most touching each other, that may hold ``key``."""
    return range(bisect_left(lasts, key), bisect_right(firsts, key))


def look_up(index: DataFrame, urls: DataFrame, url: str = "url") -> DataFrame:
    """Captures of the distinct ``urls``: binary search in the directory, then in the blocks it names.

    Keys are dealt to tasks in their order, so a task reads few directory files, one at a time.
    """
    parts = sorted(tuple(r) for r in index.groupBy("part").agg(F.min("first"), F.max("last")).select("min(first)", "max(last)", "part").collect())
    firsts, lasts, files = [p[0] for p in parts], [p[1] for p in parts], [p[2] for p in parts]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {capture_key(u) for u in batch.column(0).to_pylist()}
            yield _batch([(i, key) for key in keys for i in _touched(firsts, lasts, key)], ["part", "key"], [pa.int32(), pa.string()])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, blocks, starts, ends = None, [], [], []
        for batch in batches:
            hits = []
            for part, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != now:
                    folder, name = files[part].rsplit("/", 1)
                    store, root = open_folder(folder)
                    with store.open_input_file(f"{root}/{name}") as source:
                        blocks, starts, ends = (c.to_pylist() for c in pa.ipc.open_file(source).read_all().columns)
                    now = part
                hits += [(blocks[i], key) for i in _touched(starts, ends, key)]
            yield _batch(hits, ["block", "key"], [pa.string(), pa.string()])

    dealt = urls.select(url).distinct().mapInArrow(deal, "part int, key string")
    found = dealt.repartitionByRange("part", "key").sortWithinPartitions("part").mapInArrow(find, "block string, key string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, keys in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = [x.split("\t") for x in zlib.decompress(packed).decode().split("\n")]
                held = [x[0].encode().decode("unicode_escape") for x in lines]
                for key in keys:
                    for i in range(bisect_left(held, key), bisect_right(held, key)):
                        _, page, file, offset, length = lines[i]
                        out.append((key, None if page == "None" else int(page), file, int(offset), int(length)))
            yield _batch(out, ["key", "page_id", "file", "offset", "length"], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])

    wanted = found.groupBy("block").agg(F.collect_set("key").alias("keys"))
    return index.join(wanted, "block").select("lines", "keys").mapInArrow(search, CAPTURE)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The records of ``captures``, each read as one range of its archive."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, source = None, None
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                out = []
                for file, offset, length in zip(*(c.to_pylist() for c in whole.slice(start, 500).columns), strict=True):
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    source.seek(offset)
                    out.append(tuple(parse_record(gzip.decompress(source.read(length))).values()))
                yield _batch(out, names, kinds)

    near = captures.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / (ARCHIVE_BYTES // 8)))
    return near.sortWithinPartitions("file", "offset").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to archives, looked up in the capture index by its URL and read back."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    folder = scratch_path(spark, "archives")
    index = build_index(write_archives(pages, folder))
    return read_captures(look_up(index, pages), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
