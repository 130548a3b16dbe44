"""Removes long byte strings that occurred earlier in a collection, by sampled suffix sorting.

Every string of LENGTH bytes contains ANCHOR-byte strings; the one with the least hash is its
anchor, and equal strings have equal anchors at the same place. So only the suffixes that
start at anchors are sorted globally, by Spark's disk-backed sort, about one of 32 bytes. The
order and the common prefixes of all other suffixes are induced from them: putting equal
bytes before two suffixes keeps their order and lengthens what they have in common.

1. Runs of strings with one anchor are segments. Of equal segments, the first in order of
   document and place is the source, all others are repeats as a whole.
2. Different segments with equal anchors may still share strings. Their surroundings are
   sorted by what follows the anchor, and common prefixes are carried leftwards byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.linking import small_side
from talentlens.session import scratch_path

LENGTH, ANCHOR = 100, 32
BACK = LENGTH - ANCHOR
#: String starts that are hashed at a time; bounds the memory for very long texts.
CHUNK = 1 << 20
#: Different segments with one anchor that a task compares in memory; more are compared by a grouped table.
GROUP_SEGMENTS = 20_000
#: Sources that may be sent to every executor (about 60 bytes each); more are joined by a shuffle.
LISTED_SEGMENTS = 2_000_000

_BYTE = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_PLACE = np.uint64((1 << 24) - 1)
_SEGMENTS = "anchor long, class long, doc_id long, at long, first long, last long"


def segments(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, anchor place, and first and last start of the strings of each segment, in chunks."""
    for begin in range(0, len(text) - LENGTH + 1, CHUNK):
        h = _BYTE[np.frombuffer(text, np.uint8, min(CHUNK + LENGTH - 1, len(text) - begin), begin)]
        width, power = 1, _STEP
        while width < ANCHOR:  # hashes of twice the width from two neighbours
            h = h[:-width] * np.uint64(power) + h[width:]
            width, power = 2 * width, power * power % 2**64
        h = (h ^ (h >> np.uint64(29))) * _MIX
        least = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)  # of equal hashes, the leftmost
        width = 1
        while 2 * width <= BACK + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = BACK + 1 - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        at = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(first[1:], len(at)) - 1
        yield h[at[first]].view(np.int64), at[first] + begin, first + begin, last + begin


def _as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def _longs(*names: str) -> pa.Schema:
    return pa.schema([(n, pa.int64()) for n in names])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _longs("anchor", "class", "doc_id", "at", "first", "last")
    for batch in batches:
        parts, size = [], 0
        for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = _as_bytes(value.as_py())
            for anchor, at, first, last in segments(text):
                kind = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist())),
                                   np.uint64, len(first)).view(np.int64)
                parts.append((anchor, kind, np.full(len(at), doc_id), at, first, last))
                size += len(at)
            if size > 100_000:
                yield _batch(schema, [np.concatenate(c) for c in zip(*parts)])
                parts, size = [], 0
        if parts:
            yield _batch(schema, [np.concatenate(c) for c in zip(*parts)])


def _sources_and_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted segments: repeats (with anchor null), and the sources whose anchor has other sources."""
    schema = _longs("anchor", "doc_id", "at", "first", "last")
    held = np.empty((6, 0), np.int64)  # the last source, until the next one is known
    before = None  # the anchor of the source before it

    def decided(sources: np.ndarray, before: int | None) -> np.ndarray:
        anchors = sources[0]
        same = anchors[1:] == anchors[:-1]
        shared = np.concatenate([[before is not None and before == anchors[0]], same]) | np.append(same, False)
        return sources[:, shared]

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
        source = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = ~new & (rows[2:4] != rows[2:4, source]).any(axis=0)
        repeats, sources = rows[:, later], rows[:, new]
        held = sources[:, -1:]
        out = decided(sources, before)[:, :] if sources.shape[1] > 1 else sources[:, :0]
        if out.shape[1] and (out[:, -1] == held[:, 0]).all():
            out = out[:, :-1]  # decided when the next source is known
        if sources.shape[1] > 1:
            before = int(sources[0, -2])
        yield _batch(schema, [pa.concat_arrays([pa.nulls(repeats.shape[1], pa.int64()), pa.array(out[0])]),
                              *np.concatenate([repeats[2:], out[2:]], axis=1)])
    if held.shape[1]:
        out = decided(held, before)
        yield _batch(schema, [out[0], *out[2:]])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source, the bytes before its anchor (nearest first) and from the anchor on."""
    schema = pa.schema([*_longs("anchor", "doc_id", "at", "first", "last"), ("before", pa.binary()), ("after", pa.binary())])
    for batch in batches:
        out = []
        for doc_id, value, sources in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "sources"))):
            text = _as_bytes(value)
            for s in sources:
                out.append((s["anchor"], doc_id, s["at"], s["first"], s["last"], text[s["first"]:s["at"]][::-1], text[s["at"]:s["last"] + LENGTH]))
        yield _batch(schema, list(zip(*out)) if out else [[]] * 7)


def _padded(items: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in items), np.uint8).reshape(len(items), width)


def shared_strings(anchor: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray,
                   before: list[bytes], after: list[bytes]) -> np.ndarray:
    """Marks, for each source and each step back from its anchor, strings that an earlier source has too.

    Sources come sorted by anchor, then by `after`. order: earlier sources have smaller
    numbers. Strings start `low` to `high` bytes before the anchor.
    """
    n = len(anchor)
    right, left = _padded(after, LENGTH), _padded(before, BACK)
    sizes = np.array([len(x) for x in after])
    differ = np.concatenate([right[1:] != right[:-1], np.ones((n - 1, 1), bool)], axis=1).argmax(axis=1)
    common = np.minimum(differ, np.minimum(sizes[1:], sizes[:-1]))
    common = np.concatenate([[0], np.where(anchor[1:] == anchor[:-1], common, 0)])
    by_order = np.argsort(order, kind="stable")
    name = np.zeros(n, np.uint64)  # stands for the bytes between the string's start and the anchor
    found = np.zeros((n, BACK + 1), bool)
    for back in range(BACK + 1):
        if back:
            name = (name ^ _BYTE[left[:, back - 1]]) * np.uint64(_STEP)
            name ^= name >> np.uint64(32)
        run = np.cumsum(common < LENGTH - back).astype(np.uint64)  # sources that agree after the anchor as far as the string goes
        key = (run * _MIX ^ name) * np.uint64(_STEP)
        active = by_order[((low <= back) & (back <= high))[by_order]]
        _, source = np.unique(key[active], return_index=True)
        found[active, back] = True
        found[active[source], back] = False
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of sources that an earlier source with the same anchor has, as runs (doc_id, first, last)."""
    schema = _longs("doc_id", "first", "last")

    def runs(rows: pa.Table) -> pa.RecordBatch:
        anchor, doc_id, at, first, last = (rows.column(i).to_numpy() for i in range(5))
        order = np.empty(len(at), np.int64)
        order[np.lexsort((at, doc_id))] = np.arange(len(at))
        found = shared_strings(anchor, order, at - last, at - first, rows.column(5).to_pylist(), rows.column(6).to_pylist())
        edge = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, start = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1] - 1
        return _batch(schema, [doc_id[row], at[row] - end, at[row] - start])

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        anchor = held.column(0).to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on
        if whole > 5000:
            yield runs(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and held.num_rows:
        yield runs(held)


def _every_string(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of each source with its hash and place."""
    schema = pa.schema([("string", pa.binary()), ("doc_id", pa.int64()), ("first", pa.int64())])
    for batch in batches:
        for _, doc_id, at, first, last, before, after in zip(*(c.to_pylist() for c in batch.columns)):
            text = before[::-1] + after
            starts = range(last - first + 1)
            yield _batch(schema, [[xxhash.xxh3_128_digest(text[i:i + LENGTH]) for i in starts], [doc_id] * len(starts), [first + i for i in starts]])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, first and last: the starts of all strings of LENGTH bytes that start earlier as well, as runs.

    docs: doc_id and text. Earlier means in a document with a smaller doc_id, or before in the
    same document. Runs may overlap or repeat.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "segments")
    (docs.select("doc_id", "text").mapInArrow(_cut, _SEGMENTS).repartition("anchor").sortWithinPartitions("anchor", "class", "doc_id", "at")
     .mapInArrow(_sources_and_repeats, "anchor long, doc_id long, at long, first long, last long").write.parquet(path))
    rows = spark.read.parquet(path)
    sources = rows.where("anchor is not null")
    listed = sources.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "first", "last")).alias("sources"))
    path = scratch_path(spark, "surroundings")
    few_listed = sources.count() <= LISTED_SEGMENTS
    (docs.select("doc_id", "text").join(F.broadcast(listed) if few_listed else listed, "doc_id").mapInArrow(
        _surroundings, "anchor long, doc_id long, at long, first long, last long, before binary, after binary").write.parquet(path))
    around = spark.read.parquet(path)
    large = small_side(around.groupBy("anchor").count().where(F.col("count") > GROUP_SEGMENTS).select("anchor"))
    few = (around.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "after")
           .mapInArrow(_compared, "doc_id long, first long, last long"))
    strings = around.join(large, "anchor", "left_semi").select(around.columns).mapInArrow(_every_string, "string binary, doc_id long, first long")
    source = strings.groupBy("string").agg(F.min(F.struct("doc_id", "first")).alias("source"))
    many = (strings.join(source, "string").where("struct(doc_id, first) <> source")
            .select("doc_id", "first", F.col("first").alias("last")))
    return rows.where("anchor is null").select("doc_id", "first", "last").unionByName(few).unionByName(many)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (start and end of each removed run, end exclusive) and kept for each document.

    A byte of a text (as UTF-8) is removed if a string of LENGTH bytes that covers it starts
    earlier as well. `kept` is binary, since a run may end inside a character. Null and short
    texts lose nothing. docs: doc_id and text; others are ignored.
    """
    runs = repeated_strings(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    removed = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", removed), ("kept", pa.binary())])
        for batch in batches:
            out = []
            for doc_id, value, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                text, spans, kept, at = _as_bytes(value), [], [], 0
                for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], last + LENGTH)
                    else:
                        spans.append({"start": first, "end": last + LENGTH})
                for s in spans:
                    kept.append(text[at:s["start"]])
                    at = s["end"]
                out.append((doc_id, len(text), spans, b"".join(kept) + text[at:]))
            yield _batch(schema, list(zip(*out)) if out else [[]] * 4)

    return (docs.select("doc_id", "text").join(runs, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occurred earlier."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
