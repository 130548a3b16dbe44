"""Packs tokenized documents into training sequences by first-fit decreasing.

Documents are cut into pieces of one sequence at most. Pieces are dealt into random groups
of bounded size, and each group is packed alone: longest piece first, each into the first
sequence with room, which a tournament tree over the free room finds in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentlens.llm.linking import saved

END_ID = 1
#: Pieces per group; more pack a little tighter, fewer spread better over a cluster.
GROUP_PIECES = 8192
#: White space characters in a row that the fast encoder is not given.
LONG_RUN = 100_000
_LONG_RUN = re.compile(rf"\s{{{LONG_RUN}}}")
#: How byte-level BPE files of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The bytes and id of each token that merges make, of a byte-level BPE tokenizer file."""
    model = json.loads(tokenizer_json)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that such files write as themselves
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in set(shown))}
    made = {left + right for left, right in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])}
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if len(token) == 1 or token in made}


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE tokenizer file whose ids follow its merges."""
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=byte_ranks(tokenizer_json), special_tokens={})


@lru_cache(maxsize=2)
def exact_encoder(tokenizer_json: str, plain: bool) -> Tokenizer:
    """The slow encoder, which takes 40 MB, so it is made only for a text that needs it."""
    exact = Tokenizer.from_str(tokenizer_json)
    exact.encode_special_tokens = plain
    return exact


@lru_cache(maxsize=4)
def encode(tokenizer_json: str, plain: bool = False) -> Callable[[str], list[int]]:
    """A function from text to the ids that `tokenizers` gives; special tokens in a text count as such unless it is `plain`."""
    fast = encoder(tokenizer_json).encode_ordinary
    special = [] if plain else [t["content"] for t in json.loads(tokenizer_json).get("added_tokens") or []]

    def ids(text: str) -> list[int]:
        # the fast encoder knows no special tokens, and cannot split such long runs of white space
        if any(t in text for t in special) or len(text) > LONG_RUN and _LONG_RUN.search(text):
            return exact_encoder(tokenizer_json, plain).encode(text, add_special_tokens=False).ids
        return fast(text)

    return ids


class FirstFit:
    """Sequences of equal size in a tournament tree: each inner node holds the most free room below it."""

    def __init__(self, size: int, most: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.room = [size] * (2 * self.leaves)
        self.size = size

    def put(self, length: int) -> tuple[int, int]:
        """The first sequence with room for `length`, and the offset there."""
        room, k = self.room, 1
        while k < self.leaves:
            k *= 2
            if room[k] < length:
                k += 1
        offset = self.size - room[k]
        room[k] -= length
        place = k - self.leaves
        while k > 1:
            k //= 2
            room[k] = max(room[2 * k], room[2 * k + 1])
        return place, offset


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, size: int, keep_ids: bool = False) -> DataFrame:
    """row, doc_id, start, length, ids_crc32, doc_tokens and, if wanted, ids of each piece of at most `size` tokens."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    schema = "row long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encode(shared.value)
        for batch in batches:
            rows, kept = [], []
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(ids_of(text.as_py() or "") + [END_ID], "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append((row, doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if keep_ids:
                        kept.append(piece.astype(np.int32))
            names = ["row", "doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)]
            if keep_ids:
                names, columns = [*names, "ids"], [*columns, pa.array(kept, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_json: str, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """The pieces of all `docs` (doc_id, text) with sequence_id and offset, the place of each.

    A document is its tokens and one end token, so a null or empty text is one token. Every
    token is in one piece; pieces fill a sequence from offset 0 without gaps. A repeated row is
    packed as often as it occurs, each time at a place of its own. keep_ids adds
    the token ids, to write the sequences out. The order of rows has no meaning.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer_json, size, keep_ids))
    groups = pieces.count() // GROUP_PIECES + 1
    lengths = pieces.select(F.pmod(F.xxhash64("row", "start"), F.lit(groups)).alias("pack"), "row", "start", "length")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row", "start"], ascending=[False, True, True], kind="stable")
        fit = FirstFit(size, len(group))
        places = np.array([fit.put(n) for n in group["length"].tolist()], np.int64).reshape(-1, 2)
        return pd.DataFrame({"row": group["row"], "start": group["start"],
                             "sequence_id": group["pack"] * 2**32 + places[:, 0], "offset": places[:, 1]})

    placed = lengths.groupBy("pack").applyInPandas(place, "row long, start long, sequence_id long, offset long")
    return pieces.join(placed, ["row", "start"]).drop("row")


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
