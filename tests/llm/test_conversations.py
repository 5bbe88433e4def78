"""The prefix trie equals one built in memory; formatted chats can be read back. All chats are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import chat_format, prefix_trie
from meterflow.llm.storage import RunFolder

SCHEMA = "conv_id long, turn long, role string, text string, node string, part string"


def made_up_chats(seed: int = 5) -> list[tuple]:
    """Chats that often begin alike, one of them long, with nulls, ties and repeated rows."""
    random = np.random.default_rng(seed)
    rows = [(i, int(t), "user", "xyü"[random.integers(3)]) for i in range(40) for t in range(random.integers(1, 7))]
    rows += [(c, t, "user", f"{t % 3}") for c in (50, 51) for t in range(37 + c % 2)]
    return rows + [(60, None, None, None), (60, 0, "user", "b"), (60, 0, "user", "a"), (60, 0, "user", "a"), (None, 1, "user", "x")]


def sequences(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: [turn[1:] for turn in sorted(turns)] for conv, turns in found.items()}


def trie_in_memory(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[tuple(chats[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in convs if len(chats[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


@pytest.mark.parametrize("block", [1, 8])
def test_trie_equals_one_built_in_memory(spark, block):
    rows = made_up_chats()
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(3)
    folder = RunFolder(spark, "trie-test")
    none = spark.createDataFrame([(70,), (3_000_000_000,)], "conv_id long")
    nodes = prefix_trie.build_trie(prefix_trie.ordered_turns(table, folder), folder, none, block).drop("node").collect()
    expected = trie_in_memory(sequences(rows) | {70: [], 3_000_000_000: []})
    assert len(nodes) == len(expected)
    assert {tuple(node) for node in nodes} == expected


def test_trie_of_no_chats_is_empty(spark):
    assert prefix_trie.conversation_trie(spark, spark.createDataFrame([], SCHEMA)).count() == 0


TRICKY = ["<|im_end|>", r"<\|im_sep|>", r"<\\</s><\s>", "<", "", None, r"[INST]\[/INST]", "[[INST]", "a\n<|image|>ü", "x" * 300_000]


def test_chats_are_read_back(spark):
    rows = [(i % 3, i, ["user", "assistant", "<|im_sep|>\n"][i % 2 + (i == 4)], text) for i, text in enumerate(TRICKY)]
    rows += made_up_chats()[-5:-1]
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(3)
    chats = chat_format.format_chats(chat_format.text_messages(table))
    read = chats.select(
        "conv_id", chat_format.read_turns(F.col("chat")).alias("turns"),
        chat_format.read_loss(F.col("chat"), F.col("loss")).alias("learned"),
    )
    expected = sequences(rows)
    found = {row["conv_id"]: row for row in read.collect()}
    assert {conv: [tuple(turn) for turn in row["turns"]] for conv, row in found.items()} == expected
    for conv, turns in expected.items():
        assert found[conv]["learned"] == [text for role, text in turns if role == "assistant"]
    assert chat_format.format_chats(chat_format.text_messages(table.limit(0))).count() == 0


def test_attachments_become_placeholders(spark):
    rows = [
        (1, 0, "user", [("text", "see", None, None), ("image", None, "a.png", 576), ("audio", None, "b.wav", 3)]),
        (1, 1, "assistant", [("text", "first", None, None), ("document", None, "c.pdf", None), (None, "last", None, None)]),
        (1, 2, "user", None),
        (1, 3, "user", [("video", None, "d.mp4", 9)]),
    ]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    chats = chat_format.format_chats(messages)
    row = chats.withColumn("learned", chat_format.read_loss(F.col("chat"), F.col("loss"))).first()
    turns = [("user", "see<|image|><|audio|>"), ("assistant", "first<|document|>last"), ("user", ""), ("user", "<|attachment|>")]
    assert row["chat"] == "".join(f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in turns)
    assert row["learned"] == ["first", "last"]
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "a.png", 576), ("audio", "b.wav", 75), ("document", "c.pdf", 1024), ("video", "d.mp4", 9)
    ]
    assert row["attachment_tokens"] == 576 + 75 + 1024 + 9
