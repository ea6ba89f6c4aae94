"""WARC archives: writing pages with repeated payloads stored once, and a splittable reader.

Every record is a gzip member of its own. Several tasks can read one file: each scans its
byte range for the start of a member, accepts one that decodes to a WARC header, and reads
the records that start inside its range, the last of them beyond the range's end.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.llm.storage import open_folder, spread
from ledgerstack.session import new_folder, stored

#: Payloads below so many bytes are always stored in full.
LEAST_SHARED_BYTES = 100
SPLIT_BYTES = 8 << 20
_MAGIC, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_READ = 1 << 18
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    """One gzip member; a revisit holds the HTTP header alone."""
    payload = b"" if page["revisit"] else (page["html"] or "").encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['bytes']}\r\n\r\n").encode()
    head = {"WARC-Type": "revisit" if page["revisit"] else "response", "WARC-Date": date,
            "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
            "WARC-Payload-Digest": f"sha256:{page['digest']}"}
    if page["url"] is not None:
        head["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c < " " else c for c in page["url"])
    if page["revisit"]:
        head |= {"WARC-Refers-To": f"<urn:page:{page['first']}>", "WARC-Profile": _SAME_PAYLOAD}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    return gzip.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + http + payload + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A null ``html`` counts as empty. Of pages with equal payloads of at least 100 bytes, the
    one with the smallest ``page_id`` is stored and the others refer to it. Returns one row
    per file: ``path``, ``bytes`` and ``folder``.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).cast("long").alias("bytes"))
    shared = stored(pages.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                    "shared-payloads")
    linked = pages.join(shared, "digest", "left").withColumn(
        "revisit", F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        path, size = f"{root}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    size += out.write(_record(page, date))
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return stored(linked.mapInArrow(write, "path string, bytes long"), "archive-list").withColumn("folder", F.lit(folder))


def _members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The content of every WARC record of a file that starts from ``start`` to before ``end``."""
    at, held, base = start, b"", start  # held: bytes of the file from base on

    def more() -> bool:
        nonlocal held
        source.seek(base + len(held))
        read = source.read(_READ)
        held += read
        return bool(read)

    while at < end:
        held, base = held[at - base:], at
        while (found := held.find(_MAGIC)) < 0 or found + len(_MAGIC) > len(held):
            keep = held[-2:]
            base, held = base + len(held) - len(keep), keep
            if base >= end or not more():
                return
        at = base + found
        if at >= end:
            return
        held, base = held[found:], at
        member, content, fed = zlib.decompressobj(31), [], 0
        try:
            while not member.eof:
                if fed == len(held) and not more():
                    raise zlib.error("the file ends inside a record")
                content.append(member.decompress(held[fed:]))
                fed = len(held)
                known = b"".join(content[:2])[:len(_VERSION)]
                if not _VERSION.startswith(known[:len(_VERSION)]):
                    raise zlib.error("not a record")
        except zlib.error:
            at += 1
            continue
        yield b"".join(content)
        at = base + len(held) - len(member.unused_data)


def _fields(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def _page_number(record_id: str | None) -> int | None:
    text = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the listed files, read in ranges of ``split_bytes``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and the ``payload`` itself, null for a revisit.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                with open_folder(split["folder"])[0].open_input_file(split["path"]) as source:
                    rows, size = [], 0
                    for record in _members(source, split["start"], split["start"] + split_bytes):
                        head, _, block = record.partition(b"\r\n\r\n")
                        head = _fields(head)
                        http, _, payload = block[:int(head["content-length"])].partition(b"\r\n\r\n")
                        revisit = head["warc-type"] == "revisit"
                        rows.append({
                            "page_id": _page_number(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                            "record_type": head["warc-type"], "refers_to": _page_number(head.get("warc-refers-to")),
                            "payload_bytes": int(_fields(http)["content-length"]),
                            "stated_digest": head["warc-payload-digest"].removeprefix("sha256:"),
                            "payload": None if revisit else payload})
                        size += len(record)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("stated_digest", pa.string()), ("payload", pa.binary())])
    splits = files.where("bytes > 0").withColumn(
        "start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))))
    found = spread(splits, "path", "start").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "stated_digest string, payload binary")
    return found.withColumn("payload_digest", F.coalesce(F.sha2("payload", 256), "stated_digest")).drop("stated_digest")
