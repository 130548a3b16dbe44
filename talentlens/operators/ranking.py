"""Global ranking without a single-partition window.

A window with no partition key moves every row into one task. Here the rows are range
partitioned on the (unique) sort key, numbered inside each partition, and shifted by
the row counts of the partitions before them, which is a table of one row per
partition. The rows are saved before that, so that counting them, finding the range limits
and sorting do not compute them again. The numbered frame is materialized too (a reliable
checkpoint in the session's checkpoint folder), so the counts and the numbers come from the
same layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.session import ensure_checkpoint_dir

_LOW_BITS = 33
ROWS_PER_RANGE = 2_000_000


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Append a 1-based position in `order`, which must be a total order on the rows.

    Without `partitions`, the number of ranges grows with the row count (about
    ROWS_PER_RANGE rows each, at least the shuffle-partition setting)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    df = df.checkpoint(eager=True)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          -(-df.count() // ROWS_PER_RANGE))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("__mid", F.monotonically_increasing_id()))
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), _LOW_BITS)
    offsets = (numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__off", F.sum("__n").over(
                   Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
               .select("__part", F.coalesce("__off", F.lit(0)).alias("__off")))
    local = F.col("__mid") - F.shiftleft(part, _LOW_BITS)
    return (numbered.withColumn("__part", part).join(F.broadcast(offsets), "__part")
            .withColumn(rank_col, (F.col("__off") + local + 1).cast("bigint"))
            .drop("__part", "__off", "__mid"))
