import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from talentlens.llm.alignment import piece_file, summaries
from talentlens.llm.packing import tokenizer_file

TEXTS = [
    "Plain words, and some more words.", "", None, "  two  spaces\tand\n\nlines  ", "don't they're 12345 naïve",
    "a▁b changes in one tokenizer", "日本語の文章です。次の文。", "<|endoftext|> is plain <s> text </s>", "x", "Plain words, and some more words.",
    "emoji 👩‍👩‍👧 and   odd   spaces\u0085here", "one " * 300 + "\n" + "=" * 500 + " end",
    "nospaces" * 100 + "1234567890" * 30, "tail  ", " ", "long▁ago " * 40,
]


def direct(texts):
    """Groups, links and counts by comparing every pair of tokens of a document."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}

    def spans(ids, parts):
        at, out = 0, []
        for i, part in zip(ids, parts):
            out.append((i, at, at + len(part)))
            at += len(part)
        return out

    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        a_parts = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b = second.encode(text or "")
        b_parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            docs.append(([], [], []))
            continue
        a, b = spans(a, a_parts), spans(b, b_parts)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [tuple([i for i, _, e in side if low < e <= high] for side in (a, b)) for low, high in zip([0, *ends], ends)]
        docs.append((a, groups, [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]))
    counts = Counter(pair for *_, links in docs for pair in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    for a, groups, links in docs:
        shown_groups = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (len(a), sum(len(y) for _, y in groups), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
               sum(counts[p] for p in links), hashlib.sha256(shown_groups.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("size", [65_536, 40, 7])
def test_summaries_equal_a_comparison_of_all_tokens(spark, size):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, start string")
    got = {r["doc_id"]: tuple(r)[1:] for r in summaries(docs, tokenizer_file(), piece_file(), size).collect()}
    assert len(got) == len(TEXTS)
    for i, expected in enumerate(direct(TEXTS)):
        assert got[i] == expected, TEXTS[i]


def test_repeated_rows_stay_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "same row"), (1, "same row")], "doc_id long, text string")
    assert [r["count_sum"] for r in summaries(docs, tokenizer_file(), piece_file()).collect()] == [4, 4]
    assert summaries(docs.limit(0), tokenizer_file(), piece_file()).count() == 0
