"""Removed bytes against a direct search for every string."""

import random

import pytest

from talentlens.llm import repeats


def brute_force(rows):
    """(n_bytes, kept) by id: every string of LENGTH bytes is looked up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        keep = [True] * len(data)
        for i in range(len(data) - repeats.LENGTH + 1):
            string = data[i:i + repeats.LENGTH]
            if string in seen:
                keep[i:i + repeats.LENGTH] = [False] * repeats.LENGTH
            seen.add(string)
        out[doc_id] = (len(data), bytes(b for b, k in zip(data, keep) if k))
    return out


def made_up_documents():
    """Random texts that share passages of about the deciding length, copies, periodic and odd texts."""
    draw = random.Random(8)

    def letters(n):
        return "".join(draw.choice("abcdé ") for _ in range(n))

    passages = [letters(n) for n in (60, 85, 93, 99, 100, 101, 140, 300)]
    texts = ["".join(letters(draw.randrange(60)) + draw.choice(passages) for _ in range(5)) for _ in range(40)]
    texts += [texts[0], texts[1][20:], "x" + texts[2], "a" * 350, "ab" * 170, "a" * 99, "a" * 100, None, "", letters(99)]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("group", [20_000, 2])
def test_equals_brute_force(table, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", group)
    rows = made_up_documents()
    docs = table([(i, t, 0) for i, t in rows], "doc_id long, text string, first int")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_empty_table(table):
    assert repeats.remove_repeats(table([], "doc_id long, text string")).collect() == []
