"""Aligns the tokens that two tokenizers make of the same text.

Where tokens of both end at the same byte, the text falls into groups. Groups are found in
fragments: any byte range of a text gives the tokens up to its first common end, the complete
groups, and the tokens after its last common end. Two neighbouring fragments join to one of
the same form, in any grouping, so the ranges of a very long text are worked on by many tasks
and joined by a tree. Complete groups leave a fragment at once; only its open ends travel.

Both tokenizers treat a word the same wherever it stands, so each worker remembers the tokens
of words. The first tokenizer is byte-level BPE, the second a sentencepiece BPE model with
byte fallback and no piece that reaches into the next word.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus_counts import found, frequent, stored, with_rare
from talentlens.llm.linking import saved
from talentlens.llm.packing import byte_ranks, encode, tokenizer_file

#: A space between two words, where both tokenizers start anew.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: Longer texts are cut; also the bytes of a fragment. Fragments joined in one step of the tree.
RANGE, FAN = 65_536, 32
#: Characters aligned at a time, and words that a worker remembers.
SLICE, REMEMBERED = 200_000, 100_000

_INTS = pa.list_(pa.int32())
_RUN = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("whole", pa.bool_()), ("a", _INTS), ("b", _INTS)])
RUNS = "row long, doc_id long, start long, whole boolean, a array<int>, b array<int>"

class WordTokens:
    """Tokens of each word by both tokenizers, with the space before it."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.byte_level = encode(byte_json, plain=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        merged = {i: t for t, i in byte_ranks(byte_json).items()}
        self.shown = ([merged.get(i, b"") for i in range(max(merged) + 1)], [self._bytes_of(i) for i in range(self.pieces.get_piece_size())])
        self.sizes = [np.array(list(map(len, shown)), np.int32) for shown in self.shown]
        self.forget()

    def _bytes_of(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.same = array("b")
        self.ids, self.starts = [array("i"), array("i")], [array("q", [0]), array("q", [0])]

    def places(self, words: list[str]) -> np.ndarray:
        """A number for each word, learning the new ones."""
        new = list(set(words).difference(self.place))
        self._learn([w for w in new if w and not w[0].isspace() and not w[-1].isspace()])
        for word in new:
            if word not in self.place:  # white space at an end would join with that of a neighbour
                self._learn([word])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str]) -> None:
        """Adds new words, all in one text; if a tokenizer changes that text, in ever smaller ones to find the word."""
        if not words:
            return
        text = " " + " ".join(words)
        whole = text.encode()
        both = self.byte_level(text), list(chain.from_iterable(self.pieces.encode(words, num_threads=1)))
        same = all(b"".join(map(shown.__getitem__, ids)) == whole for shown, ids in zip(self.shown, both))
        if not same and len(words) > 1:
            half = len(words) // 2
            self._learn(words[:half])
            self._learn(words[half:])
            return
        self.place.update(zip(words, range(len(self.same), len(self.same) + len(words))))
        self.same.extend([same] * len(words))
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        for k, ids in enumerate(both):
            ids = np.array(ids if same else [], np.int32)
            starts = len(self.ids[k]) + np.searchsorted(np.cumsum(self.sizes[k][ids]), word_ends, side="right")
            self.ids[k].frombytes(ids.tobytes())
            self.starts[k].frombytes(starts.tobytes())

    def tokens(self, k: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By tokenizer k: the tokens of all words in turn, and their number up to each word."""
        starts = np.array(self.starts[k])
        first, counts = starts[places], starts[places + 1] - starts[places]
        upto = np.concatenate([[0], np.cumsum(counts)])
        return np.array(self.ids[k])[np.repeat(first - upto[:-1], counts) + np.arange(upto[-1])], upto


@lru_cache(maxsize=1)
def word_tokens(byte_json: str, piece_model: bytes) -> WordTokens:
    return WordTokens(byte_json, piece_model)


def _runs_of(rows: list[tuple], known: WordTokens) -> pa.RecordBatch:
    """The tokens of some texts (row, doc_id, start, whole, text); none for a text that a tokenizer changes."""
    if len(known.place) > REMEMBERED:
        known.forget()
    words = [WORD_START.split(r[4]) if r[4] else [] for r in rows]
    place = known.places(list(chain.from_iterable(words)))
    upto = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    changed = np.concatenate([[0], np.cumsum(np.array(known.same, bool)[place] == 0)])
    same = changed[upto[1:]] == changed[upto[:-1]]
    counts = np.diff(upto)
    place = place[np.repeat(same, counts)]
    upto = np.concatenate([[0], np.cumsum(np.where(same, counts, 0))])
    columns = [pa.array(c, t) for c, t in zip(zip(*(r[:4] for r in rows)), (pa.int64(), pa.int64(), pa.int64(), pa.bool_()))]
    for k in (0, 1):
        ids, tokens_upto = known.tokens(k, place)
        columns.append(pa.ListArray.from_arrays(pa.array(tokens_upto[upto], pa.int32()), pa.array(ids, pa.int32())))
    return pa.RecordBatch.from_arrays(columns, schema=_RUN)


def in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; between them, memory that Arrow keeps from earlier ones goes back to the system."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def tokenized(batches: Iterator[pa.RecordBatch], byte_json: str, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    """Runs of tokens for rows (row, doc_id, start, whole, text), about SLICE characters at a time."""
    known = word_tokens(byte_json, piece_model)
    for batch in in_turn(batches):
        rows, size = [], 0
        for row in zip(*batch.columns):
            rows.append(tuple(v.as_py() for v in row))
            size += len(rows[-1][4] or "")
            if size > SLICE:
                yield _runs_of(rows, known)
                rows, size = [], 0
        if rows:
            yield _runs_of(rows, known)


class Links:
    """The groups and links of a batch of runs, each of which starts and ends with a common end of tokens."""

    def __init__(self, runs: pa.RecordBatch, sizes: list[np.ndarray]):
        a, b = (runs.column(c).flatten().to_numpy() for c in "ab")
        self.tokens_a, self.tokens_b = (np.concatenate([[0], np.cumsum(runs.column(c).value_lengths().to_numpy())]) for c in "ab")
        ends_a, ends_b = np.cumsum(sizes[0][a], dtype=np.int64), np.cumsum(sizes[1][b], dtype=np.int64)
        marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.int8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        ends = np.flatnonzero(marks)
        marks = marks[ends]
        in_a, in_b, common = marks & 1 == 1, marks > 1, marks == 3
        # between two neighbouring ends lie one token of each side, and each linked pair meets once
        at_a, at_b, group = (np.cumsum(m) - m for m in (in_a, in_b, common))
        self.key = a[at_a].astype(np.int64) << 32 | b[at_b]
        self.a, self.b, self.group_a, self.group_b = a, b, group[in_a], group[in_b]
        self.last_a, self.last_b = common[in_a], common[in_b]
        self.before_a, self.before_b = (np.concatenate([[0], at[common] + 1]) for at in (at_a, at_b))
        run_ends = np.concatenate([[0], ends_a])[self.tokens_a]
        self.links = np.searchsorted(ends, run_ends, side="right")
        self.groups = np.concatenate([[0], np.cumsum(common)])[self.links]

    def texts(self) -> pa.Array:
        """The groups of each run: ids of a, a bar, ids of b; groups are set apart by semicolons."""
        tokens = np.empty(len(self.a) + len(self.b), np.int64)
        tokens[np.arange(len(self.a)) + self.before_b[self.group_a]] = self.a * 4 + self.last_a
        tokens[np.arange(len(self.b)) + self.before_a[self.group_b + 1]] = self.b * 4 + 2 * self.last_b
        upto = self.tokens_a + self.tokens_b
        tokens[upto[1:][np.diff(upto) > 0] - 1] += 1
        shown, widths = shown_tokens(int(tokens.max(initial=0)) >> 18)
        digits = shown[tokens]
        offsets = np.concatenate([[0], np.cumsum(widths[tokens])])[upto].astype(np.int32)
        return pa.StringArray.from_buffers(len(upto) - 1, pa.py_buffer(offsets), pa.py_buffer(digits[digits > 0]))


@lru_cache(maxsize=1)
def shown_tokens(blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id followed by a comma, a bar, a semicolon and nothing, as rows of bytes filled up with zeros, and their widths."""
    shown = np.array([f"{i}{mark}".encode() for i in range(blocks + 1 << 16) for mark in (",", "|", ";", "")])
    return shown.view(np.uint8).reshape(len(shown), -1), np.char.str_len(shown)


def _slices(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each has about half as many tokens as SLICE, or one run."""
    for batch in in_turn(runs):
        upto, start = np.cumsum(batch.column("a").value_lengths().to_numpy()), 0
        while start < len(batch):
            least = upto[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(upto, least + SLICE // 2, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cuts long texts (row, doc_id, text) at word starts, after `size` characters at least."""
    for batch in batches:
        for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
            text, begin, start = text.as_py(), 0, 0
            while begin < len(text):
                cut = WORD_START.search(text, begin + size)
                piece = text[begin:cut.start() if cut else len(text)]
                yield pa.RecordBatch.from_pydict({"row": [row.as_py()], "doc_id": [doc_id.as_py()], "start": [start], "whole": [False], "text": [piece]})
                begin += len(piece) + 1
                start += len(piece.encode()) + 1


_FRAGMENT = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("no", pa.int64()), ("same", pa.bool_()), ("cut", pa.bool_()),
                       ("head_a", _INTS), ("head_b", _INTS), ("start", pa.int64()), ("a", _INTS), ("b", _INTS),
                       ("tail_start", pa.int64()), ("tail_a", _INTS), ("tail_b", _INTS)])
FRAGMENTS = ("row long, doc_id long, no long, same boolean, cut boolean, head_a array<int>, head_b array<int>, start long, "
             "a array<int>, b array<int>, tail_start long, tail_a array<int>, tail_b array<int>")
_ENDS = ["row", "doc_id", "no", "cut", "head_a", "head_b", "tail_start", "tail_a", "tail_b"]


def _fragments(runs: Iterator[pa.RecordBatch], size: int, sizes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One fragment per range of `size` bytes: its open head and tail, and its complete groups between them."""
    for batch in runs:
        rows = []
        for run in zip(*batch.columns):
            row, doc_id, start = (v.as_py() for v in run[:3])
            a, b = (v.values.to_numpy() for v in run[4:])
            if len(a) == 0:
                rows.append((row, doc_id, 0, False, False, *[[], [], 0] * 2, [], []))
                continue
            ends_a, ends_b = (start + np.cumsum(s[ids], dtype=np.int64) for s, ids in zip(sizes, (a, b)))
            for no in range(start // size, (int(ends_a[-1]) - 1) // size + 1):
                # tokens belong to the range in which they end
                here = [slice(*np.searchsorted(ends, [no * size, no * size + size], side="right")) for ends in (ends_a, ends_b)]
                common = np.intersect1d(ends_a[here[0]], ends_b[here[1]], assume_unique=True)
                first, last = (int(common[0]), int(common[-1])) if len(common) else (no * size + size, no * size + size)
                (i, j), (k, m) = (np.searchsorted(ends, [first, last], side="right") for ends in (ends_a, ends_b))
                rows.append((row, doc_id, no, True, len(common) > 0, a[here[0].start:i], b[here[1].start:k], first, a[i:j], b[k:m],
                             last, a[j:here[0].stop], b[m:here[1].stop]))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FRAGMENT)], schema=_FRAGMENT)


def _added(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.concatenate([x, y])


def joined(left: dict, right: dict) -> dict:
    """The fragment of two neighbouring ranges; a group that closes between them is added to `groups`."""
    if not right["cut"]:
        end = "tail" if left["cut"] else "head"
        return left | {f"{end}_{k}": _added(left[f"{end}_{k}"], right[f"head_{k}"]) for k in "ab"}
    tail = {c: right[c] for c in ("cut", "tail_start", "tail_a", "tail_b")}
    if not left["cut"]:
        return left | tail | {f"head_{k}": _added(left[f"head_{k}"], right[f"head_{k}"]) for k in "ab"} | {"groups": left["groups"] + right["groups"]}
    group = {"start": left["tail_start"]} | {k: _added(left[f"tail_{k}"], right[f"head_{k}"]) for k in "ab"}
    return left | tail | {"groups": [*left["groups"], group, *right["groups"]]}


def _join_range(group: pd.DataFrame) -> pd.DataFrame:
    parts = [r | {"groups": []} for r in group.sort_values(["no", "tail_start"]).to_dict("records")]
    whole = reduce(joined, parts)
    return pd.DataFrame([whole | {"no": whole["no"] // FAN}])


def aligned_runs(docs: DataFrame, byte_json: str, piece_model: bytes, size: int = RANGE) -> DataFrame:
    """The tokens of all `docs` (doc_id, text) by a byte-level BPE file (a) and a sentencepiece model (b), in runs of whole groups.

    Tokens are those of a space and the text. A text that is null or empty, or that a tokenizer
    changes, has none. A text of up to `size` characters is one run (`whole`), a longer one
    several, each with its `start` in bytes. Each row of `docs` has its own `row`, also if it repeats.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_json, piece_model))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    zero = F.lit(0).cast("long").alias("start")
    short = rows.where(~is_long).select("row", "doc_id", zero, F.lit(True).alias("whole"), "text")
    runs = short.mapInArrow(lambda texts: tokenized(texts, *shared.value), RUNS)

    def fragments(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fragments(tokenized(texts, *shared.value), size, word_tokens(*shared.value).sizes)

    pieces = rows.where(is_long).mapInArrow(lambda texts: _pieces(texts, size), "row long, doc_id long, start long, whole boolean, text string")
    parts = stored(pieces.repartition("row", "start").mapInArrow(fragments, FRAGMENTS), "fragments")
    changed = parts.where("not same").select("row", "doc_id").distinct()
    parts = parts.join(changed, "row", "left_anti")
    long = parts.where("size(a) > 0").select("row", "doc_id", "start", "a", "b")
    ends, last = parts.select(_ENDS), parts.agg(F.max("no")).first()[0] or 0
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ends.schema) + ", groups array<struct<start: long, a: array<int>, b: array<int>>>"
    while True:
        level = saved(ends.groupBy("row", F.floor(F.col("no") / FAN)).applyInPandas(_join_range, schema))
        long = long.unionByName(level.select("row", "doc_id", F.inline("groups")))
        ends, last = level.select(_ENDS), last // FAN
        if last == 0:
            break
    long = long.unionByName(ends.select("row", "doc_id", zero, F.col("head_a").alias("a"), F.col("head_b").alias("b")))
    none = F.array().cast("array<int>")
    return (runs.unionByName(long.withColumn("whole", F.lit(False)))
            .unionByName(changed.select("row", "doc_id", zero, F.lit(True).alias("whole"), none.alias("a"), none.alias("b"))))


def pair_counts(runs: DataFrame, sizes: Broadcast) -> DataFrame:
    """For each pair of ids of which tokens overlap: key, a, b, n (how often) and best (whether no other a overlaps b more often)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _slices(batches):
            keys, n = np.unique(Links(run, sizes.value).key, return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    counts = stored(runs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "pairs")
    counts = counts.withColumn("a", F.shiftright("key", 32)).withColumn("b", F.col("key").bitwiseAND(2**32 - 1))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("key", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def summaries(docs: DataFrame, byte_json: str, piece_model: bytes, size: int = RANGE) -> DataFrame:
    """One row per document: tokens, groups and links, how strong the links are in the whole corpus, and a digest of the groups."""
    spark = docs.sparkSession
    sizes = spark.sparkContext.broadcast(word_tokens(byte_json, piece_model).sizes)
    runs = stored(aligned_runs(docs, byte_json, piece_model, size), "runs")
    counts = stored(pair_counts(runs, sizes), "pair-counts")
    shared = spark.sparkContext.broadcast(frequent(counts, counts.agg(F.sum("n")).first()[0] or 0, "n", "best"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for run in _slices(batches):
            links = Links(run, sizes.value)
            at, known = found(keys, links.key)
            per_run = [np.diff(v) for v in (links.tokens_a, links.tokens_b, links.groups, links.links)]
            for values in (best.astype(np.int64), n):
                strength = np.where(known, values[at], 0) if len(keys) else np.zeros(len(at), np.int64)
                per_run.append(np.diff(np.concatenate([[0], np.cumsum(strength)])[links.links]))
            unknown = np.concatenate([[0], np.cumsum(~known)])[links.links]
            yield pa.RecordBatch.from_arrays(
                [*run.columns[:4], *map(pa.array, per_run), pa.ListArray.from_arrays(pa.array(unknown, pa.int32()), pa.array(links.key[~known])), links.texts()],
                names=["row", "doc_id", "start", "whole", *_SUMS, "rare", "groups"])

    rows = runs.mapInArrow(summed, "row long, doc_id long, start long, whole boolean, " + "".join(f"{c} long, " for c in _SUMS) + "rare array<long>, groups string")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(rows.select("row", "doc_id", "start", "whole", *_SUMS, "rare", F.when(F.col("whole"), digest).alias("groups_sha256"),
                              F.when(~F.col("whole"), F.col("groups")).alias("groups")), "aligned")
    values = {"n_best": F.col("best").cast("long"), "count_sum": F.col("n")}
    parts = rows.where("not whole")
    digests = (parts.select("row", "start", "groups").repartition("row").sortWithinPartitions("row", "start")
               .mapInArrow(_digests, "row long, groups_sha256 string"))
    # each part of a long text looks up its own rare links
    long = (with_rare(parts.select("row", "doc_id", "start", *_SUMS, "rare").withColumn("of", F.col("row")).withColumn("row", F.xxhash64("row", "start")), counts, values)
            .groupBy(F.col("of").alias("row"), "doc_id").agg(*[F.sum(c).alias(c) for c in _SUMS]).join(digests, "row"))
    return with_rare(rows.where("whole").select("row", "doc_id", *_SUMS, "rare", "groups_sha256"), counts, values).unionByName(long).drop("row")


_SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the groups of each row, whose parts come in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for row, groups in zip(batch.column("row").to_pylist(), batch.column("groups")):
            if row != now:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = row, hashlib.sha256()
            else:
                digest.update(b";")
            digest.update(groups.as_py().encode())
        yield pa.RecordBatch.from_pydict({"row": pa.array([r for r, _ in done], pa.int64()), "groups_sha256": pa.array([d for _, d in done], pa.string())})
    if now is not None:
        yield pa.RecordBatch.from_pydict({"row": [now], "groups_sha256": [digest.hexdigest()]})


def piece_file(path: str | None = None) -> bytes:
    """The content of a sentencepiece model, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the summary of their alignment."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return summaries(docs, tokenizer_file(), piece_file())
