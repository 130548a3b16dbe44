"""Connected groups of similar rows, without listing the pairs of a group.

`spanning_links` compares the rows that share a key and returns a spanning forest of the
similar ones: as many links as rows at most, whatever the group's size. A key of many rows
is dealt out as pairs of blocks of bounded size, so that no task holds a whole group.
`components` joins links to groups by repeated minimum over neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.session import ensure_checkpoint_dir

#: Rows of one key that one block holds; a task compares two blocks at a time.
BLOCK_ROWS = 2048
#: Rows of a small table that may be sent to every executor (16 bytes each).
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """Marks a narrow, saved table for broadcast if it is proven small; else leaves it for a shuffled join."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


class Forest:
    """Union-find over positions 0..n-1 that remembers the links that joined two trees."""

    def __init__(self, n: int):
        self.parent = list(range(n))
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        p = self.parent
        while p[x] != x:
            p[x] = p[p[x]]
            x = p[x]
        return x

    def join(self, a: int, b: int) -> None:
        ra, rb = self.root(a), self.root(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)
            self.links.append((a, b))


def spanning_links(rows: DataFrame, items: DataFrame, forest_of: Callable[..., list[tuple[int, int]]],
                   least_ratio: float | None = None, with_key: bool = False) -> DataFrame:
    """Links (a, b) that connect all ids which are similar and share a key.

    rows: key and id (both long); items: id and item (binary). forest_of gets the items of
    some ids of one key and returns a spanning forest of the similar ones, as pairs of
    positions. Only narrow rows are shuffled, and only once, to find the keys that more than one id has.
    least_ratio: rows also have a size, and ids can be similar only if the smaller size is this
    share of the larger one. An id whose size fits no other one of its key is left out there, and
    most chance meetings end with that.
    with_key: forest_of also gets the key, so that it can leave a pair to another key.
    """
    own_key = Window.partitionBy("key")
    if least_ratio is not None:
        # in the order of sizes, a row that fits any other one fits a neighbour
        by_size = own_key.orderBy("size")
        rows = rows.withColumns({"smaller": F.lag("size").over(by_size), "larger": F.lead("size").over(by_size)})
        rows = rows.where((F.col("smaller") >= least_ratio * F.col("size") - 1e-9) | (F.col("size") >= least_ratio * F.col("larger") - 1e-9))
    met = rows.select("key", "id", F.count("*").over(own_key).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (met.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", other)
             # with more than one block, a block meets every other one, and itself within those meetings
             .where("blocks = 1 or own <> other")
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id"))
    found = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, members = None, [], []
        links: list[tuple[int, int]] = []

        def close() -> None:
            if len(ids) > 1:
                links.extend((ids[x], ids[y]) for x, y in (forest_of(members, group[0]) if with_key else forest_of(members)))

        def out() -> pa.RecordBatch:
            pairs = np.array(links, np.int64).reshape(-1, 2)
            links.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=found)

        for batch in batches:
            for key, i, j, id_, item in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, i, j) != group:
                    close()
                    group, ids, members = (key, i, j), [], []
                ids.append(id_)
                members.append(item)
            yield out()
        close()
        yield out()

    return (dealt.join(items.select("id", "item"), "id").select("key", "i", "j", "id", "item")
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "id")
            .mapInArrow(compare, "a long, b long").where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """id and component (smallest id reachable, the id itself included) for each id in `links` (a, b)."""
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # larger neighbours move to the smallest neighbour, then each id joins its smaller ones to their minimum
        large = _to_minimum(both, F.col("v") > F.col("u"))
        edges = saved(_to_minimum(large, F.lit(True)).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
                    .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()))
        before = state


def _to_minimum(edges: DataFrame, moved: Column) -> DataFrame:
    """Links the neighbours v of each u that satisfy `moved`, and u itself, to the least of them all."""
    least = F.least("u", F.min("v").over(Window.partitionBy("u")))
    own = F.struct("u", F.col("m").alias("v"))
    other = F.when(moved, F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return edges.withColumn("m", least).select(F.inline(F.array(own, F.coalesce(other, own)))).where("u <> v")
