"""Write web pages as WARC archives and read them back.

Pages are sorted by id over all tasks, so the same pages always give the same
records in the same order.  A task writes its share as gzip members and starts a
new file when one reaches a given compressed size.  Files get temporary names;
once all tasks are done they are renamed and listed in a manifest, and only what
the manifest lists is read.  A task that runs twice leaves an unlisted file.

Of pages with equal payloads the one with the largest id is a response record and
the others revisit it.  A null payload is empty.  Rows with a null id revisit
like others; rows that share the largest id are all responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

FILE_BYTES = 256 << 20
MANIFEST = "manifest.json"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One record with fresh headers and digests."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    digest = _sha1(payload)
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}>"
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{_sha1(block)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if page_id is not None:
        headers.append(("X-Page-ID", str(page_id)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", PROFILE), ("X-Refers-To-Page-ID", str(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, digest and refers_to of each page that repeats the payload of one with a larger id."""
    ids = (pages.select("page_id", F.coalesce("html", F.lit("")).alias("html"))
           .where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("digest")))
    first = (ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1 and refers_to is not null").drop("n"))
    return ids.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> list[dict]:
    """Write ``pages`` (page_id, url, html) to a new folder that all workers share; returns the manifest's files."""
    repeated = cut_lineage(revisits(pages, least_bytes))
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.sha1(html).alias("digest"), F.lit(1).alias("kind"), "url",
                        F.encode(html, "UTF-8").alias("payload"), F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to"))
    notes = repeated.select("page_id", "digest", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
                            F.lit(None).cast("binary").alias("payload"), "refers_to")
    # A page's note comes right before it, so the pages themselves are shuffled only once.
    order = ["page_id", "digest", "kind"]
    store, root = _store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        part, run = TaskContext.get().partitionId(), uuid.uuid4().hex
        done: list[tuple] = []
        out, size, records, note = None, 0, 0, (None, None, None)

        def close() -> None:
            out.close()
            done.append((f"part-{part:06d}-{len(done):05d}.warc.gz", f"part-{part:06d}-{len(done):05d}.{run}.tmp", records, size))

        for batch in batches:
            for page, digest, kind, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    note = (page, digest, refers_to)
                    continue
                if out is None:
                    out, size, records = store.open_output_stream(f"{root}/part-{part:06d}-{len(done):05d}.{run}.tmp"), 0, 0
                known = note[2] if note[:2] == (page, digest) else None
                member = gzip.compress(_record(page, url, payload, known, date), 6, mtime=0)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= file_bytes:
                    close()
                    out = None
        if out:
            close()
        columns = list(zip(*done)) or [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                              ["name", "written_as", "records", "bytes"])

    files = (rows.unionByName(notes).repartitionByRange(*order[:2]).sortWithinPartitions(*order)
             .mapInArrow(write, "name string, written_as string, records long, bytes long").collect())
    for f in files:
        store.move(f"{root}/{f.written_as}", f"{root}/{f.name}")
    listed = [{"name": f.name, "records": f.records, "bytes": f.bytes} for f in sorted(files)]
    with store.open_output_stream(f"{root}/{MANIFEST}.tmp") as out:
        out.write(json.dumps(listed).encode())
    store.move(f"{root}/{MANIFEST}.tmp", f"{root}/{MANIFEST}")
    return listed


def _read_record(stream) -> tuple[dict[str, str], bytes] | None:
    if not stream.readline():
        return None
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b": ")
        headers[name.decode()] = value.decode()
    block = stream.read(int(headers["Content-Length"]))
    stream.read(4)
    return headers, block


def read_archives(spark: SparkSession, folder: str, id_type: str = "long", payloads: bool = True) -> DataFrame:
    """All records that the manifest lists, their digests checked.

    Columns: page_id, url, record_type, payload_digest, payload_bytes, refers_to
    and payload, which is null for revisits and without ``payloads``.
    """
    store, root = _store(folder)
    with store.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        names = [f["name"] for f in json.loads(manifest.read())]
    schema = f"page_id {id_type}, url string, record_type string, payload_digest string, payload_bytes long, refers_to {id_type}, payload binary"
    if not names:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                while record := _read_record(stream):
                    headers, block = record
                    if f"sha1:{_sha1(block)}" != headers["WARC-Block-Digest"]:
                        raise ValueError(f"{name}: a record's block does not match its digest")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = headers["WARC-Type"] == "response"
                    if whole and _sha1(payload) != digest:
                        raise ValueError(f"{name}: a payload does not match its digest")
                    rows.append((headers.get("X-Page-ID"), headers["WARC-Target-URI"], headers["WARC-Type"], digest, length,
                                 headers.get("X-Refers-To-Page-ID"), payload if whole and payloads else None))
                    held += len(payload) if payloads else 200
                    if held > 4 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)],
                               ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])

    text_ids = schema.replace(f"page_id {id_type}", "page_id string").replace(f"refers_to {id_type}", "refers_to string")
    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(len(names))
    return (files.mapInArrow(read, text_ids)
            .withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")}))
