"""Web archives: write pages as WARC records, and make archives readable record by record.

Some crawlers compress a whole archive as one gzip stream, which can only be read from its start.  The
normaliser inflates such a stream once, writes each record as a gzip member of its own, and puts an
index of offsets beside the archive, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import string
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyspark.sql.functions as F
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from blockframe.llm.shared import partitions
from blockframe.session import ship_package

_BLOCK = 1 << 20
_RECORD = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"


def _record(id: str, url: str | None, payload: str, first: str, date: str) -> str:
    """One WARC record but for its last line end; ``first`` is the id of the page that holds the payload."""
    data = payload.encode()
    digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n"
    kind, refers, body = ("response", "", payload) if id == first else ("revisit", (
        f"WARC-Refers-To: <urn:page:{first}>\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"), "")
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{id}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {quote(url or '', safe=string.punctuation)}\r\n{refers}WARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + len(body.encode())}\r\n\r\n"
            f"{http}{body}\r\n")


def write(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to gzip archives in ``folder``, each archive one stream.

    Of pages with equal payloads, that of the largest id is stored as response and the others as
    revisits of it; rows that share that id are all responses.  Null payloads are empty; a null id is
    written as ``null`` and comes before all others.
    """
    ship_package(pages.sparkSession)
    frame = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    frame = frame.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = frame.groupBy("digest").agg(F.max("id").alias("first"))
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(c)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (_record(r["id"], r["url"], r["html"], r["first"], date) for r in batch.to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["value"])

    frame.join(first, "digest").select(name("id"), "url", "html", name("first")).mapInArrow(records, "value string").write.text(
        folder, compression="gzip", lineSep="\r\n")


def _inflated(source: NativeFile) -> Iterator[bytes]:
    """The content of a gzip file in blocks, whether it has one member or many."""
    machine = zlib.decompressobj(31)
    while rest := source.read(_BLOCK):
        while rest:
            yield machine.decompress(rest, _BLOCK)
            rest = machine.unconsumed_tail
            if machine.eof:
                rest, machine = machine.unused_data, zlib.decompressobj(31)


def _records(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream into whole records by their Content-Length."""
    held, need = bytearray(), None
    for block in blocks:
        held += block
        while True:
            if need is None and (end := held.find(b"\r\n\r\n")) >= 0:
                lines = bytes(held[:end]).lower().split(b"\r\n")
                need = end + 8 + next(int(x.partition(b":")[2]) for x in lines if x.startswith(b"content-length:"))
            if need is None or len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends within a record")


def _archive(path: str) -> str:
    """The name of the archive that a gzip file becomes; only its last endings are replaced."""
    return os.path.basename(path).removesuffix(".gz").removesuffix(".warc") + ".warc.gz"


def normalise(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite every archive of ``source`` into ``folder`` with an index; return ``archive`` and ``records``.

    Archives may be of any size: a task holds one block and one record at a time.  An archive and its index get their names only when complete, and a repeated task writes the same
    bytes again, so lost executors leave nothing half written under these names.  Files that would get the
    same name, such as those of equal names in different folders, raise an error before anything is written.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    shared = [name for name, n in Counter(map(_archive, files.inputFiles())).items() if n > 1]
    if shared:
        raise ValueError(f"several files would become the archive {min(shared)}")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = FileSystem.from_uri(folder)
        fs.create_dir(top)
        for path in (x.as_py() for batch in batches for x in batch["path"]):
            name, records, offset = _archive(path), 0, 0
            draft = f"{top}/{name}.{uuid.uuid4().hex}"
            origin, place = FileSystem.from_uri(path)
            with (origin.open_input_stream(place, compression=None) as source, fs.open_output_stream(draft, compression=None) as out,
                  fs.open_output_stream(f"{draft}.index", compression=None) as index):
                for record in _records(_inflated(source)):
                    member = gzip.compress(record, mtime=0)
                    out.write(member)
                    index.write(json.dumps({"archive": name, "offset": offset, "length": len(member)}).encode() + b"\n")
                    records, offset = records + 1, offset + len(member)
            fs.move(draft, f"{top}/{name}")
            fs.move(f"{draft}.index", f"{top}/{name}.jsonl")
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["archive", "records"])

    return files.mapInArrow(rewrite, "archive string, records long")


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    http, _, body = rest[:-4].partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in (head + b"\r\nhttp-" + http.partition(b"Content-Length")[2]).decode().split("\r\n"))}
    page = lambda x: x.removeprefix("<urn:page:").removesuffix(">") if x else None
    return (page(fields["warc-record-id"]), fields["warc-type"], page(fields.get("warc-refers-to")), fields["warc-target-uri"],
            fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["http-"]), body if fields["warc-type"] == "response" else None)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the normalised archives in ``folder``, found by the indexes.

    Ids are strings.  ``payload_digest`` and ``payload_bytes`` tell of the full payload, for revisits
    too; their ``payload`` is null.
    """
    ship_package(spark)
    columns = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = FileSystem.from_uri(folder)
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("archive", "ascending"), ("offset", "ascending")])
            for name in table["archive"].unique().to_pylist():
                own = table.filter(pa.compute.equal(table["archive"], name))
                with fs.open_input_file(f"{top}/{name}") as archive:
                    rows = [_parsed(gzip.decompress(archive.read_at(n, at))) for at, n in zip(own["offset"].to_pylist(), own["length"].to_pylist())]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), columns)

    index = spark.read.schema("archive string, offset long, length long").json(f"{folder}/*.jsonl")
    return index.repartition(partitions(spark), "archive", F.floor(F.col("offset") / (8 * _BLOCK))).mapInArrow(fetch, _RECORD)
