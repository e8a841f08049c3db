"""Work items from Jira and Boards webhooks: current state, unified shape and
the work-item reports.

Current state is settled by event time (``updated_at``, else ``created_at``)
and then ``hook_id``, never by arrival order, so late, reordered or replayed
hooks leave the same table.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import in_window, to_utc, ts_lit
from forgepulse.operators.merge import patch_columns, pick_row
from forgepulse.operators.ranking import rank_within
from forgepulse.operators.report_date import resolve_as_of
from forgepulse.plans import directory, hooks
from forgepulse.sources.tables import RawTables

JIRA_COLUMNS = ["source", "site", "item_id", "item_key", "title", "summary", "priority", "status", "issue_type",
                "project", "story_points", "assignee", "assignee_id", "assignee_avatar_url", "reporter",
                "reporter_avatar_url", "created_at", "updated_at", "is_deleted", "hook_id"]
BOARDS_COLUMNS = ["source", "site", "item_id", "item_key", "title", "status", "priority", "issue_type", "project",
                  "assignee", "assignee_id", "reporter", "created_at", "updated_at", "is_deleted", "hook_id"]
UNIFIED_COLUMNS = ["source", "site", "item_id", "item_key", "title", "status", "priority", "issue_type", "project",
                   "story_points", "assignee", "assignee_id", "reporter", "created_at", "updated_at", "is_deleted",
                   "hook_id"]


def upsert_work_items(jira_rows: DataFrame, step: str | None = None) -> DataFrame:
    """Current Jira issues: the change with the greatest ``updated_at`` (null lowest), then ``hook_id``.

    With ``step``, here and below: the issues that each step changed, as they were after it.
    """
    rows = jira_rows.filter(F.col("item_id").isNotNull() & F.col("site").isNotNull())
    rows = rows.withColumn("source", F.lit("jira")).withColumn("is_deleted", F.col("event") == "jira:issue_deleted")
    return pick_row(rows, ["site", "item_id"], [("updated_at", "desc"), ("hook_id", "desc")], JIRA_COLUMNS, step)


def patch_work_items(boards_rows: DataFrame, step: str | None = None) -> DataFrame:
    """Current Boards items: each column from the newest version that sets it."""
    rows = boards_rows.filter(F.col("item_id").isNotNull() & F.col("site").isNotNull())
    rows = rows.withColumn("_version", F.coalesce("updated_at", "created_at"))
    value_cols = ["item_key", "title", "status", "priority", "issue_type", "project", "assignee", "assignee_id",
                  "reporter", "created_at", "is_deleted"]
    patched = patch_columns(rows, ["site", "item_id"], ["_version", "hook_id"], value_cols,
                            F.max("updated_at").alias("updated_at"), F.max("hook_id").alias("last_hook_id"), step=step)
    return patched.select(F.lit("boards").alias("source"), "site", "item_id", "item_key", "title", "status", "priority",
                      "issue_type", "project", "assignee", "assignee_id", "reporter", "created_at", "updated_at",
                      F.coalesce("is_deleted", F.lit(False)).alias("is_deleted"), F.col("last_hook_id").alias("hook_id"), *([step] if step else []))


def unified_work_items(jira_items: DataFrame, boards_items: DataFrame, step: str | None = None) -> DataFrame:
    return (jira_items.unionByName(boards_items, allowMissingColumns=True)).select(
        *UNIFIED_COLUMNS, *([step] if step else []))


def _changed_at():
    return F.coalesce("updated_at", "created_at")


def user_work_items(items: DataFrame, as_of: datetime, days: int = 1, assignee_id: str | None = None) -> DataFrame:
    rows = items.filter(~F.col("is_deleted") & F.col("assignee_id").isNotNull()
                        & in_window(_changed_at(), as_of, days))
    if assignee_id is not None and assignee_id.strip():
        rows = rows.filter(F.col("assignee_id") == assignee_id.strip())
    return rows.select("assignee_id", "source", "site", "item_id", "item_key", "title", "status",
                       _changed_at().alias("changed_at"))


def open_issues(jira_items: DataFrame, site: str | None = None, assignee_id: str | None = None) -> DataFrame:
    rows = jira_items.filter(~F.col("is_deleted") & F.col("status").isin("In Progress", "To Do")
                             & F.col("assignee_id").isNotNull())
    if site:
        rows = rows.filter(F.col("site") == site)
    if assignee_id:
        rows = rows.filter(F.col("assignee_id") == assignee_id.strip())
    return rows.select("site", "item_id", "assignee_id", "assignee", "summary", "status", "created_at", "updated_at")


def top_assignees(items: DataFrame, users: DataFrame, as_of: datetime, days: int = 1) -> DataFrame:
    rows = items.filter(F.col("assignee_id").isNotNull() & in_window(_changed_at(), as_of, days))
    rows = rows.withColumn("_ord", F.struct(_changed_at().alias("t"), F.col("hook_id")))
    agg = rows.groupBy("source", "site", "assignee_id").agg(
        F.count(F.lit(1)).alias("ctr"), F.max_by("assignee", "_ord").alias("assignee"))
    jira = users.filter(F.col("jira_user_name").isNotNull()).select(
        F.lit("jira").alias("source"), F.col("jira_user_name").alias("assignee_id"), "email")
    boards = users.filter(F.col("boards_user_name").isNotNull()).select(
        F.lit("boards").alias("source"), F.col("boards_user_name").alias("assignee_id"), "email")
    who = jira.unionByName(boards).groupBy("source", "assignee_id").agg(F.min("email").alias("email"))
    out = agg.join(who, ["source", "assignee_id"], "left")
    ranked = rank_within(out, ["source", "site"], [F.col("ctr").desc(), F.col("assignee_id").asc()])
    return ranked.select("source", "site", "assignee_id", "assignee", "email", "ctr", "rank")


def work_item_status_daily(jira_rows: DataFrame, from_day: date, to_day: date) -> DataFrame:
    """Items per site and status at the end of each day in ``[from_day, to_day]``.

    Each change is valid from its day until the day before the issue's next
    change. Its span adds one to the count on the first day and takes it back
    after the last; the running total per site and status is the answer. Rows
    grow with the changes, and only final counts are spread over days.
    """
    rows = jira_rows.filter(F.col("site").isNotNull() & F.col("item_id").isNotNull()
                            & F.col("updated_at").isNotNull() & F.col("status").isNotNull())
    # The last change of each issue and day is its end-of-day state.
    day_rows = rows.withColumn("day", F.to_date("updated_at"))
    eod = pick_row(day_rows, ["site", "item_id", "day"], [("updated_at", "desc"), ("hook_id", "desc")],
                   ["site", "item_id", "day", "status", "event"])
    w = Window.partitionBy("site", "item_id").orderBy("day")
    spans = eod.withColumn("until", F.date_sub(F.lead("day").over(w), 1))
    lo, hi = F.lit(from_day).cast("date"), F.lit(to_day).cast("date")
    spans = spans.filter(F.col("event") != "jira:issue_deleted")
    spans = spans.withColumn("start", F.greatest("day", lo)).withColumn("stop", F.least(F.coalesce("until", hi), hi))
    spans = spans.filter(F.col("start") <= F.col("stop"))
    steps = spans.select("site", "status", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("stop", 1).alias("day"), F.lit(-1).alias("step")))).alias("s"))
    steps = steps.groupBy("site", "status", "s.day").agg(F.sum("s.step").alias("step"))
    series = Window.partitionBy("site", "status").orderBy("day")
    levels = steps.select("site", "status", "day", F.lead("day").over(series).alias("next"),
                          F.sum("step").over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("ctr"))
    return levels.filter(F.col("ctr") > 0).select(
        "site", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "status", "ctr")


def issue_time_in_status(jira_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Seconds that every Jira issue spent in each status before ``as_of``, and how often it entered it.

    A status lasts until the issue's next change. Nothing counts after a deletion until the next change.
    """
    rows = jira_rows.filter(F.col("site").isNotNull() & F.col("item_id").isNotNull() & F.col("status").isNotNull()
                            & (F.col("updated_at") < ts_lit(as_of)))
    changes = pick_row(rows, ["site", "item_id", "updated_at"], [("hook_id", "desc")],
                       ["site", "item_id", "updated_at", "status", "event"])
    changes = changes.withColumn("status", F.when(~F.col("event").eqNullSafe("jira:issue_deleted"), F.col("status")))
    issue = Window.partitionBy("site", "item_id").orderBy("updated_at")
    until = F.coalesce(F.lead("updated_at").over(issue), ts_lit(as_of))
    spans = changes.select("site", "item_id", "status", F.lag("status").over(issue).alias("before"),
                           (F.unix_micros(until) - F.unix_micros("updated_at")).alias("micros"))
    return spans.filter(F.col("status").isNotNull()).groupBy("site", "item_id", "status").agg(
        F.floor(F.sum("micros") / F.lit(1_000_000)).cast("bigint").alias("seconds"),
        F.count(F.when(~F.col("status").eqNullSafe(F.col("before")), 1)).alias("entries"))


def story_points_by_status(jira_items: DataFrame) -> DataFrame:
    rows = jira_items.filter(~F.col("is_deleted"))
    return rows.groupBy("site", "project", "status").agg(
        F.count(F.lit(1)).alias("issues"),
        F.coalesce(F.sum("story_points"), F.lit(0.0)).alias("points"),
        F.count(F.when(F.col("story_points").isNull(), 1)).alias("unestimated"))


# ---- building blocks over a tables folder -------------------------------------------

def jira_rows_of(raw: RawTables) -> DataFrame:
    return hooks.shred_jira(hooks.parse_hooks(raw.raw_hooks, "jira"))


def boards_rows_of(raw: RawTables) -> DataFrame:
    return hooks.shred_boards(hooks.parse_hooks(raw.raw_hooks, "boards"))


def items_of(raw: RawTables) -> DataFrame:
    return unified_work_items(upsert_work_items(jira_rows_of(raw)), patch_work_items(boards_rows_of(raw)))


def upsert_work_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_work_items(jira_rows_of(RawTables(spark, tables_dir)))


def patch_work_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patch_work_items(boards_rows_of(RawTables(spark, tables_dir)))


def unified_work_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_of(RawTables(spark, tables_dir))


def user_work_items_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1,
                        assignee_id: str | None = None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    as_of = resolve_as_of(raw.raw_hooks, "received_at", as_of)
    return user_work_items(items_of(raw), as_of, days, assignee_id)


def open_issues_job(spark: SparkSession, tables_dir: str, site=None, assignee_id=None) -> DataFrame:
    return open_issues(upsert_work_items(jira_rows_of(RawTables(spark, tables_dir))), site, assignee_id)


def top_assignees_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    as_of = resolve_as_of(raw.raw_hooks, "received_at", as_of)
    return top_assignees(items_of(raw), directory.users_of(raw), as_of, days)


def work_item_status_daily_job(spark: SparkSession, tables_dir: str, from_day=None, to_day=None) -> DataFrame:
    """Defaults to every day from the first to the last change in the input."""
    rows = jira_rows_of(RawTables(spark, tables_dir))
    if from_day is None or to_day is None:
        bounds = rows.filter(F.col("updated_at").isNotNull()).agg(
            F.date_format(F.min("updated_at"), "yyyy-MM-dd").alias("lo"),
            F.date_format(F.max("updated_at"), "yyyy-MM-dd").alias("hi")).first()
        from_day = from_day or (date.fromisoformat(bounds["lo"]) if bounds["lo"] else date(1970, 1, 1))
        to_day = to_day or (date.fromisoformat(bounds["hi"]) if bounds["hi"] else date(1970, 1, 1))
    return work_item_status_daily(rows, _as_date(from_day), _as_date(to_day))


def issue_time_in_status_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return issue_time_in_status(jira_rows_of(raw), resolve_as_of(raw.raw_hooks, "received_at", as_of))


def _as_date(d) -> date:
    if isinstance(d, datetime):
        return d.date()
    if isinstance(d, date):
        return d
    return to_utc(d).date()


def story_points_by_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return story_points_by_status(upsert_work_items(jira_rows_of(RawTables(spark, tables_dir))))

