"""Loading webhooks and landed pages in portions into tables that keep what earlier loads stored.

Each load adds its shredded rows to change logs, once each. Then only the pull
requests and work items that it names are merged again, from all their changes,
and take the place of their stored rows. Both steps can be repeated: a load that
stopped half way, runs twice or comes in other portions leaves the same tables.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import ts_lit
from forgepulse.plans import hooks, pulls, work_items
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse, with_keys, without_keys

PULL_REQUEST = ["git_org", "repo", "pr_number"]
PR_EVENT = [*PULL_REQUEST, "action", "event_ts"]
WORK_ITEM = ["source", "site", "item_id"]
COUNTS = "week date, table_name string, inserted bigint, changed bigint, total bigint"


def week_of(time: str | Column) -> Column:
    """The Monday of a time's UTC week."""
    return F.to_date(F.date_trunc("week", time))


def stage_hooks(store: Warehouse, raw_hooks: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``hooks.hook_tables`` from a stored copy of the queue's fields, so that bodies are read once."""
    store.replace("staged_hooks", hooks.shred_hooks(raw_hooks))
    return hooks.hook_tables(store.read("staged_hooks"))


def pull_request_changes(staged: dict[str, DataFrame], api_responses: DataFrame) -> DataFrame:
    """Countable pull-request rows of hooks and pages, with the ``day`` they came in."""
    rows = pulls.pr_candidates(staged["pr_hooks"], pulls.backfill_prs(api_responses))
    return rows.filter(pulls.admitted("login", "state")).withColumn(
        "day", F.to_date(F.coalesce("received_at", "fetched_at")))


def work_item_changes(staged: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Jira and Boards rows that name a work item, with the ``day`` they came in."""
    return tuple(rows.filter(F.col("item_id").isNotNull() & F.col("site").isNotNull()).withColumn(
        "day", F.to_date("received_at")) for rows in (staged["jira_changes"], staged["boards_changes"]))


def add_changes(store: Warehouse, staged: dict[str, DataFrame], api_responses: DataFrame) -> None:
    """Add the shredded rows of hooks and pages to the change logs."""
    jira, boards = work_item_changes(staged)
    store.append("pr_changes", pull_request_changes(staged, api_responses), ["source", "id", "response_id", "pos"],
                 "day")
    store.append("jira_changes", jira, ["hook_id"], "day")
    store.append("boards_changes", boards, ["hook_id"], "day")


def merge_pull_requests(store: Warehouse, changes: DataFrame, touched: DataFrame) -> None:
    """Merge the ``touched`` pull requests again from all their ``changes`` and store them in ``pr_events``."""
    after = pulls.merge_pr_events(with_keys(changes, touched, PULL_REQUEST)).persist()
    store.replace_rows("pr_events", after.withColumn("event_date", F.to_date("event_ts")), PULL_REQUEST, touched,
                       "event_date")
    after.unpersist()


def merge_opens_and_closes(store: Warehouse, touched: DataFrame) -> None:
    """Store the first open and last close of the ``touched`` pull requests, by date, for reports."""
    events = with_keys(store.read("pr_events").select(*pulls.PR_COUNT_COLUMNS), touched, PULL_REQUEST)
    rows = pulls.first_opens_last_closes(events).withColumn("event_date", F.to_date("event_ts"))
    store.replace_rows("opens_and_closes", rows, PULL_REQUEST, touched, "event_date")


def stored_activity(store: Warehouse, as_of: datetime, days: int = 1) -> DataFrame:
    """Opens and closes of the window for the reports of ``pulls``, from the stored days that it covers."""
    until = ts_lit(as_of)
    since = until - F.expr(f"INTERVAL {int(days)} DAYS")
    rows = store.read("opens_and_closes").filter(F.col("event_date").between(F.to_date(since), F.to_date(until)))
    return pulls.with_display_names(rows.drop("event_date"), store.read("link_identities"))


def _of_items(jira: DataFrame, boards: DataFrame, touched: DataFrame) -> list[DataFrame]:
    """The changes of the ``touched`` work items."""
    return [with_keys(log.withColumn("source", F.lit(source)), touched, WORK_ITEM).drop("source")
            for log, source in ((jira, "jira"), (boards, "boards"))]


def merge_work_items(store: Warehouse, jira: DataFrame, boards: DataFrame, touched: DataFrame) -> None:
    """As ``merge_pull_requests`` for ``work_items``; where none are stored, they are made from all changes."""
    stored = store.exists("work_items")
    if stored:
        jira, boards = _of_items(jira, boards, touched)
    after = work_items.unified_work_items(work_items.upsert_work_items(jira), work_items.patch_work_items(boards))
    kept = [without_keys(store.read("work_items"), touched, WORK_ITEM)] if stored else []
    store.replace("work_items", reduce(DataFrame.unionByName, kept, after))


def work_item_keys(jira: DataFrame, boards: DataFrame) -> DataFrame:
    return jira.withColumn("source", F.lit("jira")).select(*WORK_ITEM).unionByName(
        boards.withColumn("source", F.lit("boards")).select(*WORK_ITEM)).distinct()


def _with_effect(after: DataFrame, keys: list[str]) -> DataFrame:
    """Mark the rows of each week that are new, and those that differ in more than the hook that told of them."""
    row = F.struct(*[c for c in after.columns if c not in (*keys, "hook_id", "week")])
    before = F.lag(row).over(Window.partitionBy(*keys).orderBy("week"))
    return after.withColumns({"inserted": before.isNull(), "changed": F.coalesce(before != row, F.lit(False))})


def merge_weeks(store: Warehouse, since: date, resumed: bool) -> None:
    """Merge the changes of every week from ``since`` on into ``pr_events`` and ``work_items``.

    Each week's merge stores the rows that it named, as they were after it, in a partition of its own. A table's
    current rows are the newest of every key, and those up to a week are the table after that week's load.
    All weeks that are due are merged in one pass. If it ``resumed`` after earlier weeks, only what the
    new weeks name is merged again, from all its changes.
    """
    prs, jira, boards = (store.read(name).withColumn("week", week_of("day"))
                         for name in ("pr_changes", "jira_changes", "boards_changes"))
    due = F.col("week") >= F.lit(since)
    if resumed:
        touched = work_item_keys(jira.filter(due), boards.filter(due))
        prs = with_keys(prs, prs.filter(due), PULL_REQUEST)
        jira, boards = _of_items(jira, boards, touched)
    events = pulls.merge_pr_events(prs, step="week")
    items = work_items.unified_work_items(work_items.upsert_work_items(jira, "week"),
                                          work_items.patch_work_items(boards, "week"), "week")
    for table, after, keys in (("pr_events", events, PR_EVENT), ("work_items", items, WORK_ITEM)):
        store.write_partitions(f"{table}_by_week", _with_effect(after, keys).filter(due), ["week"])
        store.show_newest(table, f"{table}_by_week", keys, "week")


def _effects(store: Warehouse, weeks: list[date]) -> list[tuple[date, str, int, int, int]]:
    """What the load of each of the ``weeks`` added and changed in each table, and the table's rows then."""
    found = []
    for table in ("pr_events", "work_items"):
        counts = store.read(f"{table}_by_week").groupBy("week").agg(F.count_if("inserted"), F.count_if("changed"))
        counts = {week: (inserted, changed) for week, inserted, changed in counts.collect()}
        for week in weeks:
            total = sum(inserted for at, (inserted, _) in counts.items() if at <= week)
            found.append((week, table, *counts.get(week, (0, 0)), total))
    return found


def incremental_loads(store: Warehouse, raw_hooks: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Load the inputs week by week; one row per week and table with the rows it added and changed.

    Weeks that were loaded before are not loaded again, except for the last of them, which may have been cut short.
    """
    weeks = raw_hooks.select(week_of("received_at").alias("week")).unionByName(
        api_responses.select(week_of("fetched_at").alias("week"))).distinct()
    weeks = sorted(row["week"] for row in weeks.collect())
    # Without a lasting catalog, a new session finds the logs but not the current tables, and merges all weeks again.
    done = store.exists("loads") and store.exists("work_items")
    known = {row["week"] for row in store.read("loads").select("week").distinct().collect()} if done else set()
    due = [week for week in weeks if week not in known or week == max(known)]
    if due:
        since = F.lit(due[0])
        staged = stage_hooks(store, raw_hooks.filter(week_of("received_at") >= since))
        add_changes(store, staged, api_responses.filter(week_of("fetched_at") >= since))
        merge_weeks(store, due[0], resumed=bool(known))
        store.write_partitions("loads", store.spark.createDataFrame(_effects(store, due), COUNTS), ["week"])
    if not weeks:
        return store.spark.createDataFrame([], COUNTS)
    return store.read("loads").select("week", "table_name", "inserted", "changed", "total")


def warehouse_of(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """The database that one job keeps for the inputs of one folder."""
    return Warehouse(spark, f"{name}_{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}")


def incremental_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return incremental_loads(warehouse_of(spark, tables_dir, "weekly_loads"), raw.raw_hooks, raw.api_responses)
