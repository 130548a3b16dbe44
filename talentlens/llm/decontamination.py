"""Benchmark passages inside documents, found by greedy string tiling.

A document and a benchmark item are compared if they share a run of MIN_TILE words. Then the
longest run of words that both have and that no earlier tile covers becomes a tile, again and
again, down to MIN_TILE words. The share of the item's words under tiles does not depend on
the order of the tiles, so passages whose sentences were moved are caught as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.words import BareWordHashes, shingles, words_of

MIN_TILE = 5
#: Bytes of benchmark text that tasks hold at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 32_000_000


def tiles(document: np.ndarray, item: np.ndarray, seeds: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: (start in document, start in item, words) of non-overlapping common runs.

    seeds: all (position in document, position in item) where runs of `least` words are equal.
    """
    open_runs = []
    seeds = sorted(seeds, key=lambda s: (s[0] - s[1], s[0]))
    start = 0
    for k in range(1, len(seeds) + 1):
        if k == len(seeds) or seeds[k] != (seeds[k - 1][0] + 1, seeds[k - 1][1] + 1):
            d, i = seeds[start]
            open_runs.append((-(seeds[k - 1][0] - d + least), d, i))
            start = k
    heapq.heapify(open_runs)
    in_document, in_item = np.zeros(len(document), bool), np.zeros(len(item), bool)
    found = []
    while open_runs:
        length, d, i = heapq.heappop(open_runs)
        length = -length
        free = ~(in_document[d:d + length] | in_item[i:i + length])
        if free.all():
            in_document[d:d + length] = in_item[i:i + length] = True
            found.append((d, i, length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= least:
                heapq.heappush(open_runs, (a - b, d + a, i + a))
    return found


class Benchmark:
    """Items (item_id, text) with an index of their runs of words."""

    def __init__(self, items: list[tuple[int, str]], least: int):
        hashes = BareWordHashes()
        self.ids = [i for i, _ in items]
        self.words = [hashes.of(words_of(t)) for _, t in items]
        self.least = least
        #: Items shorter than a tile are looked up as a whole, each length in an index of its own.
        self.index: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for width in {min(least, len(w)) for w in self.words} - {0}:
            own = [(k, shingles(w, width)) for k, w in enumerate(self.words) if min(least, len(w)) == width]
            runs = np.concatenate([s for _, s in own])
            order = np.argsort(runs, kind="stable")
            item = np.concatenate([np.full(len(s), k) for k, s in own])[order]
            self.index[width] = runs[order], item, np.concatenate([np.arange(len(s)) for _, s in own])[order]

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """(item_id, coverage, tiles) of each item that shares a run with the text."""
        for width, (runs, item, place) in self.index.items():
            if len(words) < width:
                continue
            own = shingles(words, width)
            low = np.searchsorted(runs, own)
            hits = np.flatnonzero(runs[np.minimum(low, len(runs) - 1)] == own)
            seeds: dict[int, list[tuple[int, int]]] = {}
            for d in hits.tolist():
                k = int(low[d])
                while k < len(runs) and runs[k] == own[d]:
                    seeds.setdefault(int(item[k]), []).append((d, int(place[k])))
                    k += 1
            for k, pairs in seeds.items():
                found = tiles(words, self.words[k], pairs, width)
                yield self.ids[k], sum(t[2] for t in found) / len(self.words[k]), len(found)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, min_tile: int = MIN_TILE) -> DataFrame:
    """doc_id, item_id, coverage and n_tiles of each benchmark item that a document holds.

    docs: doc_id, text; benchmark: item_id, text. An item counts if tiles of `min_tile` words
    or more cover at least `coverage` of its words. Case and punctuation at word ends do not
    matter. Null and empty texts match nothing; an item of fewer words must appear whole.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        own = Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()], min_tile)
        part = docs.select("doc_id", "text").mapInArrow(_matcher(own, coverage), "doc_id long, item_id long, coverage double, n_tiles int")
        found = part if found is None else found.unionByName(part)
    return found


def _matcher(benchmark: Benchmark, coverage: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = BareWordHashes()
        for batch in batches:
            rows = [(doc_id, *m) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for m in benchmark.matches(hashes.of(words_of(text.as_py()))) if m[1] >= coverage]
            columns = zip(*rows) if rows else ((), (), (), ())
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "item_id", "coverage", "n_tiles"])

    return match


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
