"""Web archives (WARC) with one Zstandard frame per record and a shared dictionary.

A dictionary built from archived records stands at the head of every file in a
skippable frame, so each record can be read on its own and still compresses as
if its neighbours had been seen.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import materialise
from lendscope.session import fresh_path

DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_ROWS = 400
_SAMPLE_BYTES = 16 << 10  # of one record in the dictionary's sample
_END = b"\r\n"


_NO_PAGE = 1 << 64  # above all page ids, which take 64 bits


def _uri(page: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_PAGE if page is None else page & _NO_PAGE - 1)}>"


def _page(uri: str) -> int | None:
    number = uuid.UUID(uri.strip("<>")).int
    if number == _NO_PAGE:
        return None
    return number - _NO_PAGE if number >> 63 else number


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record which has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c if " " < c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_uri(page)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {address}"] if address else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: {_uri(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + _END * 2 + block + _END * 2


def parse_record(data: bytes) -> dict:
    """What ``record`` wrote: page_id, payload_bytes, payload_digest, record_type, refers_to and payload."""
    head, _, rest = data.partition(_END * 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(_END * 2)
    revisit = fields["WARC-Type"] == "revisit"
    size = next(int(x.split(b":")[1]) for x in http.split(_END) if x.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or for too few samples the samples themselves, which Zstandard can use as one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-_DICTIONARY_BYTES:].lstrip(b"\x37") or b"WARC/1.1"


def read_archive(stream) -> Iterator[bytes]:
    """The records of one archive, each decompressed on its own."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    rest = b""
    while chunk := rest or stream.read(1 << 20):
        frame, data = decompressor.decompressobj(), []
        while True:
            data.append(frame.decompress(chunk))
            if frame.eof:
                break
            chunk = stream.read(1 << 20)
            if not chunk:
                raise ValueError("the archive ends within a record")
        rest = frame.unused_data
        yield b"".join(data)


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", date: str = "2026-07-01T00:00:00Z", revisit_from: int = 100) -> DataFrame:
    """Write a record for every page to archives in ``folder``; returns (path, records) of each file.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, that with the
    least id is a response and the others are revisits of it. Null pages have an empty
    payload, null addresses are left out, and pages with a null id are always responses.
    Pages that share an id each have their own record. Every task writes one file and renames it when
    it is complete, so a repeated task replaces its own file. ``folder`` must be on a
    file system that all executors share.
    """
    rows = pages.select(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").alias("url"), F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("mark", F.xxhash64("payload"))  # tells apart pages that share an id
    digests = materialise(rows.where(F.length("payload") >= revisit_from).select("id", "mark", F.unhex(F.sha2("payload", 256)).alias("digest")), "digests")
    first = materialise(digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated_payloads")
    revisits = digests.join(first, "digest").where("id > refers_to").select("id", "mark", "refers_to").distinct()

    size = max(1, pages.count())
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, _SAMPLE_ROWS / size) * (1 << 30))).select("id", "url", F.substring("payload", 1, _SAMPLE_BYTES).alias("payload"))
    dictionary = build_dictionary([record(r["id"], r["url"], bytes(r["payload"]), "0" * 64, None, date) for r in sample.limit(2 * _SAMPLE_ROWS).collect()])

    def write(batches):
        from pyspark import TaskContext

        task = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        name = f"{root}/part-{task.partitionId():05d}.warc.zst"
        part = f"{name}.{task.taskAttemptId()}"
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        stream, n = None, 0
        for batch in batches:
            for page, address, payload, refers_to in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                if stream is None:
                    system.create_dir(root, recursive=True)
                    stream = system.open_output_stream(part, compression=None)
                    stream.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                stream.write(compressor.compress(record(page, address, payload, hashlib.sha256(payload).hexdigest(), refers_to, date)))
                n += 1
        if stream is not None:
            stream.close()
            system.move(part, name)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/part-{task.partitionId():05d}.warc.zst"], "records": [n]})

    return materialise(rows.join(revisits.hint("shuffle_hash"), ["id", "mark"], "left").select("id", "url", "payload", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def read_archives(files: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of archives named in column path, one row each; ``payloads`` adds the responses' payloads."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *(["payload"] if payloads else [])]
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())][: len(names)])

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows = []
                    for data in read_archive(stream):
                        rows.append({k: v for k, v in parse_record(data).items() if k in names})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + (", payload binary" if payloads else "")
    files_per_task = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(files_per_task, "path").mapInArrow(read, ddl)


def archive_folder(spark) -> str:
    return fresh_path(spark, "corpus", "archives")
