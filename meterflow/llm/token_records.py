"""Token ids of a corpus in record files for training, with an offset index for shuffled reads.

Each record file has an index file beside it. Layout, all little-endian:

* record: payload length (u64), masked CRC-32 of those 8 bytes (u32), payload,
  masked CRC-32 of the payload (u32). The payload is a flag (u8: has an id), the
  bytes of a token id (u8: 2 if the vocabulary allows it, else 4), the document
  id (i64) and the token ids.
* index: per record its byte offset (u64) and the number of tokens before it
  in the file (u64); a last entry holds both totals.

A checksum is masked (rotated and offset), so that records which themselves
hold checksums stay safe. Files get names of their own and count only once the
manifest lists them, so a task that runs twice leaves no double records.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import RunFolder, file_system, spread

HEAD, TAIL, IDENTITY = "<QI", "<I", "<BBq"
HEAD_BYTES, TAIL_BYTES, IDENTITY_BYTES = map(struct.calcsize, (HEAD, TAIL, IDENTITY))
SPAN_BYTES = 8 << 20
CACHED_WORDS = 1_500_000  # about 300 MB
# str.split() also splits at these, tokenizers do not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class WordTokenizer:
    """A tokenizer that drops white space, with the ids of each distinct word kept as `width` bytes each.

    No token spans white space, so the ids of a text are those of its words.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per Spark task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.width = 2 if max(self.tokenizer.get_vocab().values(), default=0) < 1 << 16 else 4
        self.ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("H" if self.width == 2 else "I", x.ids).tobytes() for x in found]

    def encode(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            return self._encode([text])[0]
        words = text.split()
        found = list(map(self.ids.get, words))
        if None in found:
            gaps = [i for i, ids in enumerate(found) if ids is None]
            new = list({words[i] for i in gaps})
            if len(self.ids) + len(new) > CACHED_WORDS:
                self.ids.clear()
            self.ids.update(zip(new, self._encode(new)))
            for i in gaps:
                found[i] = self.ids[words[i]]
        return b"".join(found)


@lru_cache(maxsize=2)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


def write_token_records(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    folder: RunFolder | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode every text, append `end_id`, write record files in order of doc_id; returns the manifest.

    The manifest has one row per file: shard (its place in the order), path,
    records, tokens. Null ids come first; null and empty texts hold the end id
    only; rows may repeat. An empty table gives an empty manifest. Other columns
    are not read. `tokenizer` is the path of a description (JSON) whose tokens
    never span white space.
    """
    folder = folder or RunFolder(spark, "token-records")
    with open(tokenizer, encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())  # a vocabulary, whatever the corpus
    target = f"{folder.path}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = _tokenizer(description.value), TaskContext.get().partitionId()
        width, end = tokenizer.width, end_id.to_bytes(tokenizer.width, "little")
        files, top = file_system(target)
        files.create_dir(top, recursive=True)
        name, index, at, tokens = f"{shard:07d}-{uuid.uuid4().hex}", [], 0, 0
        out = None
        for batch in batches:
            out = out or files.open_output_stream(f"{top}/{name}.rec")
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(value.as_py() or "") + end
                payload = struct.pack(IDENTITY, key is not None, width, key or 0) + ids
                length = struct.pack("<Q", len(payload))
                out.write(length + struct.pack(TAIL, masked_crc(length)) + payload + struct.pack(TAIL, masked_crc(payload)))
                index.append((at, tokens))
                at, tokens = at + HEAD_BYTES + len(payload) + TAIL_BYTES, tokens + len(ids) // width
        if out:
            out.close()
            with files.open_output_stream(f"{top}/{name}.idx") as file:
                file.write(np.array([*index, (at, tokens)], dtype="<u8").tobytes())
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "path": f"{target}/{name}", "records": len(index), "tokens": tokens}]
            )

    tie = F.xxhash64("text")  # many rows may share an id, or have none
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id", tie)
        .sortWithinPartitions("doc_id", tie)
    )
    return folder.store(ordered.mapInArrow(write, "shard long, path string, records long, tokens long"), "manifest")


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each file's index into spans of about `SPAN_BYTES`, to be read by separate tasks."""
    for batch in batches:
        for file in batch.to_pylist():
            files, path = file_system(file["path"])
            with files.open_input_stream(f"{path}.idx") as source:
                offsets = np.frombuffer(source.read(), dtype="<u8").reshape(-1, 2)[:, 0]
            cuts = [0]
            while cuts[-1] < len(offsets) - 1:
                after = np.searchsorted(offsets, offsets[cuts[-1]] + np.uint64(SPAN_BYTES), side="right") - 1
                cuts.append(max(cuts[-1] + 1, int(after)))
            keep = {"path": file["path"], "file_start": file["file_start"]}
            yield pa.RecordBatch.from_pylist([keep | {"first": a, "last": b} for a, b in zip(cuts, cuts[1:])])


def read_token_records(manifest: DataFrame, shuffle_seed: int | None = None) -> DataFrame:
    """(doc_id, start, ids) per record, checksums verified; start counts the tokens of all records before it.

    With a seed, spans of the files and the records inside them come in random
    order, found through the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                files, path = file_system(span["path"])
                with files.open_input_file(f"{path}.idx") as source:
                    source.seek(16 * span["first"])
                    index = np.frombuffer(source.read(16 * (span["last"] + 1 - span["first"])), "<u8").reshape(-1, 2)
                with files.open_input_file(f"{path}.rec") as source:
                    source.seek(int(index[0, 0]))
                    data = source.read(int(index[-1, 0] - index[0, 0]))
                order = np.arange(len(index) - 1)
                if shuffle_seed is not None:
                    np.random.default_rng([shuffle_seed, zlib.crc32(path.encode()), span["first"]]).shuffle(order)
                rows = []
                for i in order:
                    at = int(index[i, 0] - index[0, 0])
                    length, check = struct.unpack_from(HEAD, data, at)
                    payload = data[at + HEAD_BYTES : at + HEAD_BYTES + length]
                    (whole,) = struct.unpack_from(TAIL, data, at + HEAD_BYTES + length)
                    if masked_crc(data[at : at + 8]) != check or masked_crc(payload) != whole:
                        raise ValueError(f"damaged record {span['first'] + i} in {path}.rec")
                    known, width, key = struct.unpack_from(IDENTITY, payload)
                    ids = np.frombuffer(payload, f"<u{width}", offset=IDENTITY_BYTES).astype("<u4").tobytes()
                    start = span["file_start"] + int(index[i, 1])
                    rows.append((key if known else None, start, ids))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    spans = spread(files, "path").mapInArrow(_spans, "path string, file_start long, first long, last long")
    order = F.rand(shuffle_seed) if shuffle_seed is not None else F.xxhash64("path", "first")
    return spread(spans, order).mapInArrow(read, "doc_id long, start long, ids binary")
