"""Line removal, benchmark passages and packing on small made-up documents."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from talentlens.llm.decontamination import contaminated
from talentlens.llm.linking import spanning_links
from talentlens.llm.packing import pack, tokenizer_file

LINE = "the quick brown fox jumps over the lazy dog near the old river bank while rain falls on green hills and stones"


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_reordered_passage_is_found(table):
    words = [f"w{i}" for i in range(40)]
    moved = " ".join(["before", *words[20:], "between", *words[:20], "after"])
    docs = table([(1, moved.upper()), (2, " ".join(words[:12])), (3, None), (4, ""), (5, "so, short")], "doc_id long, text string")
    items = table([(7, " ".join(words) + "."), (8, "so short"), (9, None), (10, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in contaminated(docs, items).collect()} == {(1, 7, 1.0, 2), (5, 8, 1.0, 1)}
    assert contaminated(docs, items.limit(0)).collect() == []


def test_packed_tokens_are_those_of_the_tokenizer(table):
    texts = ["Hello world", None, "", "é" * 300, "<|endoftext|> is text here", "a b " * 400, "x" * 5000, " " * 3000, "Hello world",
             "a" + " " * 2_000_000 + "b"]
    got = pack(table(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file(), size=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids) for r in pieces)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    # within a group, whose number is in the upper bits, first fit never leaves two sequences that would fit into one
    half_empty = [i >> 32 for i, n in sequences.items() if n <= 32]
    assert max(sequences.values()) <= 64 and len(half_empty) == len(set(half_empty))


def test_repeated_documents_are_packed_each_at_its_own_place(table):
    got = pack(table([(1, "same text")] * 3, "doc_id long, text string"), tokenizer_file(), size=8).collect()
    assert len(got) == 3 and len({(r.sequence_id, r.offset) for r in got}) == 3


@pytest.mark.parametrize("operator", [lambda d: pack(d, tokenizer_file())])
def test_empty_table(table, operator):
    assert operator(table([], "doc_id long, text string")).collect() == []


def test_keys_are_shuffled_once_and_sizes_that_fit_nothing_are_left_out(table):
    rows = table([(7, 1, 100), (7, 2, 50), (7, 3, 90), (7, 4, 20), (8, 5, 30), (9, 5, 30), (9, 6, 10)], "key long, id long, size int")
    items = table([(i, bytes([i])) for i in range(1, 7)], "id long, item binary")
    links = spanning_links(rows, items, lambda members: [(0, i) for i in range(1, len(members))], least_ratio=0.8)
    assert [set(r) for r in links.collect()] == [{1, 3}]
    plan = links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert len(re.findall(r"hashpartitioning\(key#\d+L, \d+\)", plan)) == 1
