"""Token ids, record files and web archives: equal to the tokenizers library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from meterflow.llm import bpe, token_records, warc
from meterflow.llm.queries import tokenizer_path
from tests.llm.made_up import documents, prose

tokenizers = pytest.importorskip("tokenizers")

TEXTS = [
    (3, "Hello  world\n\n it's 42 naïve Öl 東京 🙂"), (1, None), (2, ""), (2, "a<|endoftext|>b  "), (None, " x"),
    (5, "z" * 3000), (6, prose(1, 2000)), (7, "tab\tand\x1cseparators\x00   end "), (8, "  non breaking"),
]


def library(name: str):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_and_decoded_texts_equal_the_library(spark):
    tokenizer = library("byte_bpe_50k.json")
    rows = bpe.encode_documents(spark, documents(spark, TEXTS), tokenizer_path("byte_bpe_50k.json")).collect()
    expected = [(str(i), tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS]
    assert sorted((str(r["doc_id"]), ids_of(r["ids"])) for r in rows) == sorted(expected)
    for row in rows:
        assert row["decoded"] == tokenizer.decode(ids_of(row["ids"]), skip_special_tokens=False)


def test_records_read_back_in_order_and_shuffled(spark):
    tokenizer = library("word_bpe_49k.json")
    manifest = token_records.write_token_records(spark, documents(spark, TEXTS), tokenizer_path("word_bpe_49k.json"), 2)
    rows = token_records.read_token_records(manifest).collect()
    expected = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in TEXTS)
    assert sorted((str(r["doc_id"]), ids_of(r["ids"])) for r in rows) == expected
    at = 0
    ordered = sorted(rows, key=lambda r: r["start"])
    for row in ordered:
        assert row["start"] == at
        at += len(row["ids"]) // 4
    ids = [r["doc_id"] for r in ordered]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    shuffled = token_records.read_token_records(manifest, shuffle_seed=3).collect()
    assert sorted(map(str, shuffled)) == sorted(map(str, rows))


def test_archives_read_back(spark):
    html = ["<p>one</p>" * 50, None, "", "<p>one</p>" * 50, "ü", "ü"]
    pages = [(i, f"http://example.org/{i} ä" if i else None, h) for i, h in enumerate(html)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, row string")
    rows = {r["page_id"]: r for r in warc.read_warc(warc.write_warc(spark, table)).collect()}
    last = {h or "": i for i, _, h in pages}
    assert len(rows) == len(pages)
    for i, _, text in pages:
        payload, row = (text or "").encode(), rows[i]
        response = last[text or ""]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_bytes"] == len(payload)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == response else ("revisit", response))
        assert row["payload"] is None or bytes(row["payload"]) == payload
    assert warc.read_warc(warc.write_warc(spark, table.limit(0))).count() == 0


def test_several_files_are_read_by_several_tasks(spark):
    table = documents(spark, [(i, f"text {i}") for i in range(40)])
    manifest = token_records.write_token_records(spark, table, tokenizer_path("word_bpe_49k.json"), 2)
    assert token_records.read_token_records(manifest).rdd.getNumPartitions() > 1
    pages = spark.createDataFrame([(i, None, f"<p>{i}</p>") for i in range(40)], "page_id long, url string, html string")
    assert warc.read_warc(warc.write_warc(spark, pages.repartition(4))).rdd.getNumPartitions() > 1
