"""Long histories of pull requests: cycle times over trailing weeks and a table of contents of all events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.operators.paging import PagedTable
from forgepulse.plans import pulls
from forgepulse.plans.loads import warehouse_of, week_of
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse

# With this size a quantile is off by less than half a percent of the ranks.
SKETCH_SIZE = 800
SPANS = (4, 13, 52)
PAGE_ROWS = 100


def weekly_sketches(oc: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """A mergeable sketch of the open-to-close seconds per repository and week of the close."""
    return pulls.pr_durations(oc).groupBy("git_org", "repo", week_of("closed_at").alias("week")).agg(
        F.count("*").alias("prs"), F.kll_sketch_agg_bigint("duration_s", F.lit(sketch_size)).alias("sketch"))


def _quantiles(merged: str = "sketch") -> list:
    return [F.kll_sketch_get_quantile_bigint(merged, F.lit(q)).alias(name) for name, q in (("p50_s", 0.5), ("p90_s", 0.9))]


def store_cycle_times(store: Warehouse, oc: DataFrame) -> None:
    """Keep the weekly sketches, so that later questions need no pull request."""
    store.replace("cycle_times", weekly_sketches(oc), ["week"])


def cycle_times_between(store: Warehouse, since: date, until: date, by: tuple[str, ...] = ("git_org",)) -> DataFrame:
    """Median and 90th percentile of the weeks from ``since`` to ``until``, both included, from stored sketches."""
    weeks = store.read("cycle_times").filter(F.col("week").between(F.lit(since), F.lit(until)))
    merged = weeks.groupBy(*by).agg(F.sum("prs").alias("prs"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(*by, "prs", *_quantiles())


def cycle_time_trend(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Cycle times per Git org over the trailing ``spans`` of weeks, for each week up to its newest close.

    Each week's sketch is merged into the spans that hold it; no pull request is read twice.
    """
    weekly = sketches.groupBy("git_org", "week").agg(
        F.sum("prs").alias("prs"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    newest = F.max("week").over(Window.partitionBy("git_org"))
    spread = weekly.withColumn("newest", newest).withColumn("weeks", F.explode(F.array(*[F.lit(n) for n in spans])))
    last = F.least(F.date_add("week", 7 * (F.col("weeks") - 1)), "newest")
    spread = spread.withColumn("week", F.explode(F.sequence("week", last, F.expr("INTERVAL 7 DAYS"))))
    merged = spread.groupBy("git_org", "week", "weeks").agg(
        F.sum("prs").alias("prs"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select("git_org", "week", "weeks", "prs", *_quantiles())


def event_contents(events: PagedTable, page_rows: int = PAGE_ROWS) -> DataFrame:
    """What each page of the stored events holds, so that a reader can open the page of a given day."""
    page = F.ceil(F.col("row_number") / page_rows).cast("bigint")
    return events.numbered().groupBy(page.alias("page")).agg(
        F.max("event_ts").alias("newest"), F.min("event_ts").alias("oldest"), F.count("*").alias("events"),
        F.count_distinct("git_org", "repo").alias("repos"))


def cycle_time_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle_time_trend(weekly_sketches(pulls.open_close_of(RawTables(spark, tables_dir))))


def event_contents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = PagedTable(warehouse_of(spark, tables_dir, "pages"), "pr_events", pulls.newest_first())
    events.write(pulls.pr_events_of(RawTables(spark, tables_dir), pulls.PR_COUNT_COLUMNS))
    return event_contents(events)
