"""Web archives: pages as WARC records in .warc.zst files that share a trained dictionary.

A file starts with a skippable Zstandard frame that holds the dictionary; each
record follows as a frame of its own, so any record can be read alone. Pages
whose payload another page holds are written as revisits of that page.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import RunFolder, file_system, numbered, spread

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
DICTIONARY_BYTES = 112_640
LEVEL = 3
SAMPLE_ROWS, SAMPLE_CHARS = 1000, 65_536
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame, text: str) -> bytes:
    """A dictionary from at most SAMPLE_ROWS records of moderate length; empty if they are too few to train on.

    The records are chosen by a hash and their row numbers; only the chosen ones leave their tasks.
    """
    short = pages.filter(F.length(text).between(1, SAMPLE_CHARS)).select("row", text)
    chosen = short.select(F.xxhash64(text).alias("order"), "row").orderBy("order", "row").limit(SAMPLE_ROWS).select("row")
    sample = short.join(F.broadcast(chosen), "row", "left_semi").select(text).collect()
    try:
        records = [r[0].encode() for r in sample]
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(row: int, page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{row}>"


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP head only, whose Content-Length still tells the payload's size."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = page["row"] != page["response_row"]
    block = http.encode() + (b"" if revisit else payload)
    name = _name(page["row"], page["page_id"])
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%/:?#[]@!$&'()*+,;=") if page["url"] else name[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": _name(page["response_row"], page["response_id"]), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(
    spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime.datetime | None = None
) -> DataFrame:
    """Archive every row of (page_id, url, html); returns the manifest: one path per file.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with
    the largest page_id (null ids last, then the last row) is the response and
    the others revisit it. Null html is an empty payload; a null url is written
    as the record's own name. An empty table gives an empty manifest. Other
    columns are not read. A file counts only once the manifest lists it.
    """
    folder = RunFolder(spark, "warc")
    date = (captured_at or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = numbered(pages.select("page_id", "url", "html"), folder, "row")
    html = F.coalesce("html", F.lit(""))
    # Two digests together: SHA-1 alone can be made to agree for different payloads.
    key = F.when(F.octet_length(html) >= min_revisit_bytes, F.concat(F.sha1(html), F.sha2(html, 256)))
    rows = rows.withColumn("payload_key", F.coalesce(key, F.concat(F.lit("row "), "row")))
    best = rows.groupBy("payload_key").agg(F.max(F.struct("page_id", "row")).alias("best"))
    linked = rows.join(best, "payload_key").select(
        "row", "page_id", "url", "html",
        F.col("best.row").alias("response_row"), F.col("best.page_id").alias("response_id"),
    )
    dictionary = spark.sparkContext.broadcast(train_dictionary(rows, "html"))  # at most DICTIONARY_BYTES
    target = f"{folder.path}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary.value) if dictionary.value else None
        if shared:
            shared.precompute_compress(level=LEVEL)  # once, not for every record
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        files, top = file_system(target)
        files.create_dir(top, recursive=True)
        name, out = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            if out is None:
                out = files.open_output_stream(f"{top}/{name}")
                if shared:
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary.value)) + dictionary.value)
            for page in batch.to_pylist():
                out.write(compressor.compress(_record(page, date)))
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{target}/{name}"}])

    return folder.store(linked.mapInArrow(write, "path string"), "manifest")


def _frames(source) -> Iterator[bytes]:
    """The records of an archive, one frame at a time, with the dictionary from its first frame."""
    data, shared = source.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", data[4:])[0]))
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    while data := data or source.read(READ_BYTES):
        frame, record = decompressor.decompressobj(), []
        while True:
            record.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(READ_BYTES)
            if not data:
                raise ValueError("an archive ends inside a record")
        data = frame.unused_data
        yield b"".join(record)


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def _page_of(name: str | None) -> int | None:
    number = name.split(":")[2] if name else ""
    return int(number) if number else None


def read_warc(manifest: DataFrame) -> DataFrame:
    """Per record: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload (null for revisits).

    The payload of every response is checked against its digest.
    """
    schema = (
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, inner = file_system(path)
            with files.open_input_stream(inner) as source:
                for frame in _frames(source):
                    head, _, rest = frame.partition(b"\r\n\r\n")
                    fields = _fields(head)
                    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and digest_of(payload) != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
                    row = {
                        "page_id": _page_of(fields["WARC-Record-ID"]),
                        "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "payload_bytes": int(_fields(http)["Content-Length"]),
                        "payload_digest": digest,
                        "refers_to": _page_of(fields.get("WARC-Refers-To")),
                        "payload": None if revisit else payload,
                    }
                    yield row

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in read(batches):
            rows.append(row)
            size += len(row["payload"] or b"") + 200
            if size >= READ_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )
    return spread(manifest, "path").mapInArrow(batched, schema)
