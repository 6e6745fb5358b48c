"""Token ids against public tokenizer libraries, decoding and packing as exact round trips."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blockframe.llm import byte_bpe, packing
from blockframe.llm.pieces import PATTERN

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
JSON = os.path.join(FOLDER, "byte_bpe_50k.json")
TEXTS = ["", None, " ", "Hello world's  end\n\n\tnow 123 don't!!", "<|endoftext|> ", "é" * 700, "ab" * 900, "a" * 3000, "\x1c\x85​ 　x",
         "日本語のテキスト 🙂🙂👩‍👩‍👧", " " * 300 + "x", "\0\r\n", "The the THE tHe", "Donaudampfschifffahrtsgesellschaft " * 9]


@pytest.fixture(scope="module")
def coder():
    with open(RANKS, "rb") as f:
        return byte_bpe._encoder(f.read())


@pytest.fixture(scope="module")
def library(coder):
    with open(RANKS, "rb") as f:
        ranks = {byte_bpe.base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(), st.text("abehinorst ", max_size=60), st.text("a !'.\n", max_size=40)))
def test_transducer_agrees_with_library(coder, library, text):
    assert np.frombuffer(coder(text), "<u4").tolist() == library.encode_ordinary(text)


def test_encode_and_decode(spark, library):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    rows = byte_bpe.decode(byte_bpe.encode(df, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")


def test_broken_characters_when_decoding(spark, library):
    first = np.array(library.encode_ordinary("🙂")[:1], "<u4").tobytes()
    df = spark.createDataFrame([(first,), (None,)], "ids binary")
    assert {r["decoded"] for r in byte_bpe.decode(df, RANKS).collect()} == {"�", ""}


def check_packed(spark, texts):
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), JSON).collect()
    model = Tokenizer.from_file(JSON)
    model.encode_special_tokens = True
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["length"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["context_size"]))
    assert sorted(documents) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = [x for _, piece, _, _ in sorted(documents[i]) for x in piece]
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(piece) == n and total == len(ids) for _, piece, n, total in documents[i])
    for pieces in sequences.values():
        end = 0
        for offset, n, _ in sorted(pieces):
            assert offset == end
            end += n
        assert end == pieces[0][2] <= 1024 and end.bit_count() == 1  # full, so nothing is padded


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(4)
    words = "the of and window gap filling tokens é größe 12 ! long".split()
    check_packed(spark, TEXTS + [" ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 300, 1500]))) for _ in range(90)])
    check_packed(spark, [])


def test_batches_of_a_task_are_packed_together(spark):
    most = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        df = spark.createDataFrame([(i, "a window " * (i % 90)) for i in range(200)], "doc_id int, text string").coalesce(1)
        rows = packing.pack(df, JSON, step_tokens=2048).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", most)
    sizes = {r["sequence_id"]: (r["context_size"], r["step_group"]) for r in rows}
    assert sum(size for size, _ in sizes.values()) == sum(r["length"] for r in rows)
    # only the end of the task leaves sequences below the smallest context size: one for each power of two
    small = [size for size, _ in sizes.values() if size < min(packing.CONTEXT_SIZES)]
    assert len(small) == len(set(small))
    steps = defaultdict(list)
    for size, group in sizes.values():
        steps[size, group].append(size)
    for size in packing.CONTEXT_SIZES:
        assert sum(sum(held) < 2048 for (s, _), held in steps.items() if s == size) <= 1


@given(st.lists(st.integers(0, 5000), max_size=60))
def test_plan_covers_all_lengths(lengths):
    seen = defaultdict(list)
    for size, window in packing.plan(lengths):
        assert sum(n for _, _, n in window) == size and size.bit_count() == 1
        for k, start, n in window:
            seen[k].append((start, start + n))
    for k, n in enumerate(lengths):
        ends = sorted(seen[k])
        assert [a for a, _ in ends] + [n] == [0] + [b for _, b in ends] if n else not ends
