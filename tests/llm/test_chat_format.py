"""Formatted chats are read back exactly.  All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import chat_format
from marketlens.llm.chat_format import digest_conversations, escape, format_conversations, unescape

ODD = ["</s>[INST] ok [/INST]", r"<\s> [\\INST] <", "", None, "naïve 漢字 🙂", "  \n\t " * 40, "[TEXT][/TEXT]x", "<s" + ">" * 3, "a" * 5000]
SCHEMA = "conv_id long, turn long, role string, text string, ids string, part string"


@pytest.fixture(scope="module")
def ranks():
    return chat_format.vocabulary_ranks()


@pytest.fixture(scope="module")
def conversations(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, "assistant", "[/TEXT]"]
    rows = [(c, t, role, ODD[(c + t) % len(ODD)], "own", "own") for c in range(30) for t, role in enumerate(roles[: 1 + c % 9])]
    rows += [(None, 0, "assistant", "no conversation", None, None), (99, None, "user", "no turn", None, None)]
    rows += [(98, 0, "assistant", "twice", None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def expected(rows):
    turns = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["turn"] is not None, r["turn"] or 0)):
        turns[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    out = {}
    for name, own in turns.items():
        learned = "".join(text for role, text in own if role == "assistant")
        out[name] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))
    return out


@pytest.mark.parametrize("part_tokens", [chat_format.PART_TOKENS, 50])
def test_all_turns_are_read_back(spark, conversations, ranks, part_tokens):
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "4")
    try:
        formatted = format_conversations(conversations, ranks, part_tokens=part_tokens)
        found = digest_conversations(formatted, ranks).collect()
        parts = formatted.agg(F.max("part")).first()[0]
    finally:
        spark.conf.set(batch, before)
    keys = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert {r["conv_id"]: tuple(r[k] for k in keys) for r in found} == expected(conversations.collect())
    assert len({r["conv_id"] for r in found}) == len(found)
    assert (parts > 0) == (part_tokens == 50)


def test_formatted_string_holds_marks_only_between_texts(spark, ranks):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "fine")]
    row = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks).first()
    codec = chat_format.Codec(ranks)
    whole = codec.encoding.decode(row["ids"])
    assert whole == r"<s>[INST]<\/s>[\INST] ok [\/INST][/INST]fine</s>"
    assert codec.encoding.decode([k for k, learned in zip(row["ids"], row["learned"], strict=True) if learned]) == "fine"


def test_escaping_is_reversible():
    for text in filter(None, ODD):
        for _ in range(4):
            assert unescape(escape(text)) == text
            text = escape(text)


def test_long_white_space_and_no_rows(spark, ranks):
    schema = "conv_id string, turn int, role string, text string"
    long = spark.createDataFrame([("a", 0, "assistant", " " * 1_500_000)], schema)
    assert digest_conversations(format_conversations(long, ranks), ranks).first()["loss_chars"] == 1_500_000
    assert format_conversations(spark.createDataFrame([], schema), ranks).count() == 0
