"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Documents are compared as sets of word shingles. Equal sets form one class, and only one
document of each class is compared further. A signature has CHUNKS chunks of CHUNK_SIZE
b-bit minimum hashes. If two signatures differ in at most MAX_DISTANCE places, then by the
pigeonhole principle some chunk differs in one place at most; so each document is filed
under every chunk with one place left out, and all pairs within that distance meet. At a
similarity of 0.85, a pair differs in 7.5 of 50 places on average, and in more than 19 about
once in 100,000 cases. Documents that meet are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.linking import Forest, components, saved, small_side, spanning_links
from talentlens.llm.words import WordHashes, shingles, words_of

CHUNKS, CHUNK_SIZE = 10, 5
PLACES = CHUNKS * CHUNK_SIZE
MAX_DISTANCE = 2 * CHUNKS - 1


def near_duplicates(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text; others are ignored).

    Documents are linked if 100 * |A and B| >= percent * |A or B|. component_id is the
    smallest doc_id reachable over links. A text shorter than a shingle is one shingle; a
    null, empty or blank text has none and is linked with nothing. percent should be 80 or
    more: below that the signature distance misses pairs.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(docs.mapInArrow(_signer(shingle_words), "doc_id long, n_shingles long, class binary, signature binary"))
    classes = (signed.where("n_shingles > 0").groupBy("class")
               .agg(F.min("doc_id").alias("id"), F.first("signature").alias("item")))
    classes = saved(classes)
    close = components(spanning_links(_filed(classes), classes, _close_forest))
    close = saved(close.select(F.col("component").alias("key"), "id"))
    sets = (docs.join(small_side(close.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
            .mapInArrow(_set_maker(shingle_words), "id long, item binary"))
    links = spanning_links(close, sets, _linker(percent))
    found = (classes.select("class", "id").join(components(links), "id", "left")
             .select("class", F.coalesce("component", "id").alias("component_id")))
    return (signed.join(found, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _signer(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        factors = np.random.default_rng(7).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            n, classes, signatures = [], [], []
            for text in batch.column("text"):
                s = np.unique(shingles(hashes.of(words_of(text.as_py())), width))
                n.append(len(s))
                classes.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                signatures.append(_signature(s, factors) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "class", "signature"])

    return sign


def _signature(s: np.ndarray, factors: np.ndarray, step: int = 4096) -> bytes:
    """For each factor, 16 bits of the least product with a member; long sets go in steps."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for i in range(0, len(s), step):
        least = np.minimum(least, (s[i:i + step, None] * factors).min(axis=0))
    # the top bits of a minimum are nearly constant; lower ones tell minima apart
    return ((least >> np.uint64(16)) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def _filed(classes: DataFrame) -> DataFrame:
    """Each class under every chunk with one place left out."""
    def part(place: int):
        return F.substring("item", 2 * place + 1, 2)

    keys = [F.xxhash64(F.lit(PLACES * c + out), *[part(CHUNK_SIZE * c + p) for p in range(CHUNK_SIZE) if p != out])
            for c in range(CHUNKS) for out in range(CHUNK_SIZE)]
    return classes.select(F.explode(F.array(*keys)).alias("key"), "id")


def _close_forest(items: list[bytes]) -> list[tuple[int, int]]:
    """Connects signatures within MAX_DISTANCE, growing one tree at a time."""
    if len(items) == 2 and items[0] == items[1]:
        return [(0, 1)]
    signatures = np.frombuffer(b"".join(items), "<u2").reshape(len(items), -1)
    links, rest = [], np.arange(1, len(items))
    reached = [0]
    while len(rest):
        x = reached.pop() if reached else None
        if x is None:
            reached, rest = [int(rest[0])], rest[1:]
            continue
        near = (signatures[rest] != signatures[x]).sum(axis=1) <= MAX_DISTANCE
        links += [(x, int(y)) for y in rest[near]]
        reached += rest[near].tolist()
        rest = rest[~near]
    return links


def _set_maker(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            items = [np.unique(shingles(hashes.of(words_of(t.as_py())), width)).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(items, pa.binary())], names=["id", "item"])

    return sets


def _linker(percent: int, columns: int = 4096):
    """A function that connects sets of 64-bit values with 100 * |A and B| >= percent * |A or B|."""
    def link(items: list[bytes]) -> list[tuple[int, int]]:
        sets = [np.frombuffer(x, np.uint64) for x in items]
        n = len(sets)
        sizes = np.array([len(s) for s in sets])
        values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), sizes)
        shared = count[column] > 1
        row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((n, n), np.float32)
        for start in range(0, int((count > 1).sum()), columns):
            lo, hi = np.searchsorted(column, [start, start + columns])
            has = np.zeros((n, columns), np.float32)
            has[row[lo:hi], column[lo:hi] - start] = 1
            both += has @ has.T
        forest = Forest(n)
        for x in range(n - 1):
            common = both[x, x + 1:].astype(np.int64)
            for y in np.nonzero(100 * common >= percent * (sizes[x] + sizes[x + 1:] - common))[0].tolist():
                forest.join(x, x + 1 + y)
        return forest.links

    return link


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
