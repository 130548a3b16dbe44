"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from talentlens.llm.near_dedup import near_duplicates


def brute_force(rows, width=3, percent=85):
    """(n_shingles, component) by id, from every pair of texts."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_documents():
    """Random words with chains of edited copies, exact copies and odd texts."""
    draw = random.Random(3)
    rows = []
    for _ in range(6):
        words = [f"w{draw.randrange(400)}" for _ in range(150)]
        for _ in range(8):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(draw.randrange(5)):
                words[draw.randrange(150)] = f"x{draw.randrange(10**6)}"
    rows += [None, "", " \n\t", "one", "One", "one two", "a b c", "A  B\nc", "é É", "É É", " ", "same " * 500, "same same same"]
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_equals_brute_force_and_ignores_other_columns(table):
    rows = made_up_documents()
    docs = table([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, component_id int, item string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_kept_marks_one_document_of_each_group(table):
    docs = table([(5, "a b c d"), (3, "a b c d"), (9, None), (7, "")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in near_duplicates(docs).collect()} == {3: True, 5: False, 7: True, 9: True}


def test_a_group_larger_than_a_block(table, monkeypatch):
    monkeypatch.setattr("talentlens.llm.linking.BLOCK_ROWS", 3)
    rows = made_up_documents()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows)


def test_empty_table(table):
    assert near_duplicates(table([], "doc_id long, text string")).collect() == []
