"""Regional job demand: the (state, category) grid, stored counts from earlier result
files, counts parsed from stored result pages, and the resumable backfill between them.

Demand tables are small (states x categories) but the pages they come from grow with
every fetch; page parsing and the per-cell choice of the latest usable page are
distributed aggregates, and only the bounded category list reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlens.functions.profile import log_demand
from talentlens.operators.vectors import broadcast_if_small, collect_bounded, materialize
from talentlens.plans.common import Tables
from talentlens.sources import demand as dsrc
from talentlens.sources import pages as psrc
from talentlens.sources import result_files
from talentlens.sources import tables as io
from talentlens.streaming.tables import VersionedTable

MAX_CATEGORIES = 10_000
CELL = ["state", "category"]


def grid_of(regions: DataFrame, categories: DataFrame) -> DataFrame:
    """Every wanted state paired with every category.

    The category list is a checked small dimension, so each state row is expanded with a
    generator instead of a join.
    """
    cats = sorted({r["category"] for r in collect_bounded(categories, MAX_CATEGORIES, "job_categories")})
    return regions.select("state").distinct().select(
        "state", F.explode(F.array(*[F.lit(c) for c in cats])).alias("category"))


def demand_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All demand cells: each wanted state with each job category."""
    t = Tables(spark, tables_dir)
    return grid_of(t.regions, t.categories)


def combine_state_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-state result rows stacked into one demand table and written out."""
    t = Tables(spark, tables_dir)
    path = t.out("demand_stored")
    io.write_table(dsrc.combine_results(t.demand_counts), path)
    return spark.read.parquet(path)


def state_category_demand_of(stored: DataFrame) -> DataFrame:
    """Mean log demand per stored (state, category); keys absent here mean demand 1."""
    return stored.groupBy(*CELL).agg(F.count(F.lit(1)).alias("rows"),
                                     F.avg(log_demand("job_count")).alias("demand"))


def state_category_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log job demand of each stored state and category."""
    t = Tables(spark, tables_dir)
    return state_category_demand_of(dsrc.combine_results(t.demand_counts)).select(
        "state", "category", F.col("rows").cast("bigint").alias("rows"), "demand")


def pages_of(result_pages: DataFrame) -> DataFrame:
    """Distinct pages with blocked flag, count text and parsed count (NULL when blocked)."""
    return psrc.parsed_pages(result_pages).withColumn(
        "usable_count", F.when(~F.col("blocked"), F.col("job_count")))


def extract_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job count shown on each stored search-result page."""
    p = psrc.parsed_pages(Tables(spark, tables_dir).result_pages)
    return p.select("page_id", "state", "category", "fetched_at", "count_text", "job_count")


def flag_blocked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocking challenges and failed fetches, which yield no count."""
    p = pages_of(Tables(spark, tables_dir).result_pages)
    return p.select("page_id", "state", "category", "blocked", F.col("usable_count").alias("job_count"))


def stored_counts_of(stored: DataFrame) -> DataFrame:
    """Greatest non-NULL stored count of each cell."""
    return stored.where(F.col("job_count").isNotNull()).groupBy(*CELL).agg(
        F.max("job_count").alias("stored_count"))


def fresh_counts_of(pages: DataFrame) -> DataFrame:
    """Per cell, the count of the latest non-blocked parsed page (ties to the greatest page_id)."""
    usable = pages.where(F.col("usable_count").isNotNull())
    best = F.max(F.struct(F.col("fetched_at"), F.col("page_id"), F.col("usable_count")))
    return usable.groupBy(*CELL).agg(best.alias("b")).select(
        *CELL, F.col("b.usable_count").alias("fresh_count"))


def backfill_of(grid: DataFrame, stored: DataFrame, pages: DataFrame) -> DataFrame:
    """A stored count wins; a missing one takes the fresh page count; otherwise NULL."""
    s = broadcast_if_small(stored_counts_of(stored))
    f = broadcast_if_small(fresh_counts_of(pages))
    j = grid.join(s, CELL, "left").join(f, CELL, "left")
    return j.select(
        "state", "category", "stored_count",
        F.coalesce("stored_count", "fresh_count").alias("job_count"),
        F.when(F.col("stored_count").isNotNull(), F.lit("stored"))
        .when(F.col("fresh_count").isNotNull(), F.lit("fresh")).alias("source"),
    )


def pending_demand_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells with no stored count yet, which still have to be fetched."""
    t = Tables(spark, tables_dir)
    have = stored_counts_of(dsrc.combine_results(t.demand_counts)).select(*CELL)
    return grid_of(t.regions, t.categories).join(broadcast_if_small(have), CELL, "left_anti")


def backfill_demand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing stored counts filled from freshly parsed pages; stored counts never change."""
    t = Tables(spark, tables_dir)
    return backfill_of(grid_of(t.regions, t.categories), dsrc.combine_results(t.demand_counts),
                       pages_of(t.result_pages))


def build_demand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resumable demand job: stored results plus parsed pages into one table per cell.

    The newest finished output joins the stored counts, so a rerun after a stop keeps
    every count already found and gives the same table. Each run writes a new version; one
    that was stopped half-way is never read.
    """
    t = Tables(spark, tables_dir)
    versions = VersionedTable(spark, t.out("demand_table"))
    previous = versions.current()
    stored = dsrc.combine_results(t.demand_counts)
    if previous is not None:
        stored = stored.unionByName(previous.select("state", "category", "job_count"))
    table = backfill_of(grid_of(t.regions, t.categories), stored, pages_of(t.result_pages)).select(
        "state", "category", "job_count")
    versions.add(table)
    return versions.current()


def write_demand_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand table written as headered CSV, one folder per state, and read back."""
    t = Tables(spark, tables_dir)
    table = build_demand_table(spark, tables_dir)
    folder = t.out("demand_by_state_csv")
    dsrc.write_demand_csv(table, folder)
    return dsrc.read_demand_csv(spark, folder)


def demand_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: cells with a stored count, with only a page count, and still missing."""
    t = Tables(spark, tables_dir)
    pages = pages_of(t.result_pages)
    bf = backfill_of(grid_of(t.regions, t.categories), dsrc.combine_results(t.demand_counts), pages)
    cov = bf.groupBy("state").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum((F.col("source") == "stored").cast("long")).alias("stored"),
        F.sum((F.col("source") == "fresh").cast("long")).alias("fresh"),
        F.sum(F.col("job_count").isNull().cast("long")).alias("missing"))
    pg = pages.groupBy("state").agg(F.count(F.lit(1)).alias("pages"),
                                     F.sum(F.col("blocked").cast("long")).alias("blocked_pages"))
    states = t.regions.select("state").distinct()
    return (states.join(cov, "state", "left").join(broadcast_if_small(pg), "state", "left").select(
        "state",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["cells", "stored", "fresh", "missing", "pages", "blocked_pages"]]))


def utc_day(ts: str):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def page_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetch outcomes: failed, blocked, parsed and pages without a count."""
    p = psrc.parsed_pages(Tables(spark, tables_dir).result_pages)
    failed = F.col("failed")
    blocked = ~failed & F.col("blocked")
    parsed = ~failed & ~blocked & F.col("job_count").isNotNull()
    return p.groupBy(utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(failed.cast("long")).alias("failed"),
        F.sum(blocked.cast("long")).alias("blocked"),
        F.sum(parsed.cast("long")).alias("parsed"),
    ).withColumn("no_count", F.col("pages") - F.col("failed") - F.col("blocked") - F.col("parsed"))


def demand_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertised jobs of each state and category month by month, and the change since the month before.

    A month takes the count of its latest usable page. It stands for the months after it too, up
    to the cell's next month with a page or, for the last one, to the latest month of any cell.
    """
    pages = pages_of(Tables(spark, tables_dir).result_pages).where(F.col("usable_count").isNotNull())
    latest = F.max_by("usable_count", F.struct("fetched_at", "page_id"))
    monthly = materialize(pages.groupBy("state", "category", F.trunc(utc_day("fetched_at"), "month").alias("since")).agg(
        F.count("*").alias("pages"), latest.alias("job_count")), small=True)
    last = F.lit(monthly.agg(F.max("since")).first()[0]).cast("date")
    cell = Window.partitionBy("state", "category").orderBy("since")
    until = F.coalesce(F.add_months(F.lead("since").over(cell), -1), last)
    change = F.col("job_count") - F.lag("job_count").over(cell)
    spans = monthly.select("*", until.alias("until"), change.alias("change"))
    month = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month")
    has_pages = F.col("month") == F.col("since")
    return spans.select("*", month).select(
        "state", "category", "month", F.when(has_pages, F.col("pages")).otherwise(0).alias("pages"), "job_count",
        F.when(has_pages, F.col("change")).otherwise(0).alias("change"))


def demand_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per category over all states: coverage, total, mean log demand, top state."""
    table = build_demand_table(spark, tables_dir)
    return table.groupBy("category").agg(
        F.count("job_count").alias("states_with_count"),
        F.sum("job_count").alias("total_jobs"),
        F.avg(log_demand("job_count")).alias("mean_log_demand"),
        F.min(F.when(F.col("job_count").isNotNull(),
                     F.struct((-F.col("job_count")).alias("k"), F.col("state").alias("s")))).alias("top"),
    ).select("category", F.col("states_with_count").cast("bigint").alias("states_with_count"),
             F.col("total_jobs").cast("bigint").alias("total_jobs"), "mean_log_demand",
             F.col("top.s").alias("top_state"))


def demand_backfill_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells filled one fetch day at a time; each cell keeps the count of its earliest day.

    Rounds in day order fill a cell from the first day that has a usable page, using
    that day's latest page; the whole sequence of rounds reduces to one aggregate per
    cell over (day, latest fetch of that day), so no loop over days is needed.
    """
    t = Tables(spark, tables_dir)
    pages = pages_of(t.result_pages).where(F.col("usable_count").isNotNull())
    day = utc_day("fetched_at")
    per_cell = pages.groupBy(*CELL).agg(F.min(F.struct(
        day.alias("day"), (-F.unix_micros("fetched_at")).alias("t"), (-F.col("page_id")).alias("p"),
        F.col("usable_count").alias("c"))).alias("b")).select(
        *CELL, F.col("b.day").alias("day"), F.col("b.c").alias("fresh_count"))
    stored = broadcast_if_small(stored_counts_of(dsrc.combine_results(t.demand_counts)))
    j = grid_of(t.regions, t.categories).join(stored, CELL, "left").join(
        broadcast_if_small(per_cell), CELL, "left")
    return j.select(
        "state", "category", F.coalesce("stored_count", "fresh_count").alias("job_count"),
        F.when(F.col("stored_count").isNull(), F.col("day")).alias("filled_day"))


def fill_result_files(spark: SparkSession, folder: str, result_pages: DataFrame, combined: str) -> DataFrame:
    """Fills the missing counts of the result files in `folder` from stored pages and writes the files back.

    The rows of all files together are written to `combined`, a folder of headered text files,
    and returned. Counts that are there never change, and no file gains or loses a row.
    """
    rows = result_files.filled(result_files.read_result_files(spark, folder), fresh_counts_of(pages_of(result_pages)))
    result_files.write_result_files(rows, folder)
    dsrc.write_demand_csv(result_files.demand_rows(result_files.read_result_files(spark, folder)), combined, by_state=False)
    return dsrc.read_demand_csv(spark, combined, by_state=False)
