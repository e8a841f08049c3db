"""Activity over the whole history: sliding windows, bus factors, waiting reviews and evidence beside reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import parse_ts, ts_lit, vget
from forgepulse.operators.merge import pick_row
from forgepulse.plans import directory, hooks, pulls, reports, work_items
from forgepulse.sources.tables import RawTables

PULL_REQUEST = ["git_org", "repo", "pr_number"]
WINDOW_DAYS = (1, 7, 30)


def activity_windows(oc: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Exact distinct developers, repositories and pull requests per org in the window that ends with each day.

    Somebody who is active on a day counts in the windows that end on it and the following days, up to
    their next active day, which carries on from there. Each active day thus adds one at its start and
    takes one back at its end, and a running total gives every window, whatever its length, without
    reading an event twice.
    """
    names = {"developers": ["login"], "repos": ["repo"], "prs": ["repo", "pr_number"]}
    rows = oc.select("git_org", F.to_date("event_ts").alias("day"), F.inline(F.array(*[
        F.struct(F.lit(what).alias("what"), F.to_json(F.struct(*columns)).alias("name"))
        for what, columns in names.items()])))
    active = rows.distinct()
    following = F.lead("day").over(Window.partitionBy("git_org", "what", "name").orderBy("day"))
    spans = active.withColumn("following", following).select(
        "git_org", "what", "day", "following", F.explode(F.array(*[F.lit(n) for n in window_days])).alias("days"))
    end = F.least(F.date_add("day", F.col("days")), F.coalesce("following", F.date_add("day", F.col("days"))))
    steps = spans.select("git_org", "what", "days", F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("step")), F.struct(end.alias("day"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("git_org", "days", "day").agg(*[
        F.sum(F.when(F.col("what") == what, F.col("step")).otherwise(0)).alias(what)
        for what in names])
    series = Window.partitionBy("git_org", "days").orderBy("day")
    total = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = steps.select("git_org", "days", "day", F.lead("day").over(series).alias("until"),
                          *[F.sum(what).over(total).alias(what) for what in names])
    last_day = oc.agg(F.to_date(F.max("event_ts"))).first()[0]
    until = F.least(F.date_sub("until", 1), F.lit(last_day).cast("date"))
    return levels.filter((F.col("prs") > 0) & (F.col("day") <= until)).select(
        "git_org", F.explode(F.sequence("day", until)).alias("day"), "days", "developers", "repos", "prs")


def repo_bus_factor(oc: DataFrame) -> DataFrame:
    """How few authors wrote half of a repository's pull requests, and who wrote most."""
    author = F.coalesce(F.max(F.when(F.col("action") == "opened", F.col("login"))), F.max("login"))
    written = oc.groupBy(*PULL_REQUEST).agg(author.alias("login")).groupBy("git_org", "repo", "login").agg(
        F.count("*").alias("own"))
    repo = Window.partitionBy("git_org", "repo")
    most_first = repo.orderBy(F.col("own").desc(), "login")
    ranked = written.withColumn("place", F.row_number().over(most_first)).withColumn(
        "prs", F.sum("own").over(repo)).withColumn(
        "together", F.sum("own").over(most_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return ranked.groupBy("git_org", "repo").agg(
        F.max("prs").alias("prs"), F.count("*").alias("authors"),
        F.min(F.when(2 * F.col("together") >= F.col("prs"), F.col("place"))).cast("bigint").alias("bus_factor"),
        F.min_by("login", "place").alias("top_author"),
        (F.max("own") / F.max("prs")).alias("top_share"))


def pending_pr_reviews(parsed_hooks: DataFrame, as_of: datetime) -> DataFrame:
    """Open pull requests and the reviewers they wait for, from the hooks that changed them up to ``as_of``.

    A wait starts with the first hook of the unbroken run, up to the last one, that all name the reviewer.
    """
    v = F.col("v")
    reviewers = F.try_variant_get(v, "$.pull_request.requested_reviewers", "array<struct<login string>>")
    names = F.array_distinct(F.filter(F.transform(F.coalesce(reviewers, F.array()), lambda r: F.lower(F.trim(
        r["login"]))), lambda name: name.isNotNull() & (name != "")))
    carried = parsed_hooks.withColumn("updated_at", parse_ts(vget(v, "$.pull_request.updated_at"))).withColumn(
        "reviewers", names)
    changes = hooks.shred_pr(carried, carry=("updated_at", "reviewers")).dropna(subset=PULL_REQUEST).filter(
        F.col("updated_at") <= ts_lit(as_of))
    changes = pick_row(changes, [*PULL_REQUEST, "updated_at"], [("hook_id", "desc")],
                       [*PULL_REQUEST, "updated_at", "state", "login", "reviewers"])
    pull_request = Window.partitionBy(*PULL_REQUEST)
    ordered = changes.withColumn("place", F.row_number().over(pull_request.orderBy("updated_at"))).withColumn(
        "last", F.max("place").over(pull_request))
    named = ordered.select(*PULL_REQUEST, "updated_at", "state", "login", "place", "last",
                           F.explode("reviewers").alias("reviewer"))
    # Places that follow each other without a gap keep the same distance to their number in the row.
    nth = F.row_number().over(Window.partitionBy(*PULL_REQUEST, "reviewer").orderBy("place"))
    runs = named.withColumn("run", F.col("place") - nth).groupBy(*PULL_REQUEST, "reviewer", "run").agg(
        F.min("updated_at").alias("waiting_since"), F.max("place").alias("place"), F.max("last").alias("last"),
        F.max_by("state", "place").alias("state"), F.max_by("login", "place").alias("login"))
    waited = F.unix_micros(ts_lit(as_of)) - F.unix_micros("waiting_since")
    return runs.filter((F.col("place") == F.col("last")) & (F.col("state") == "open")).select(
        "reviewer", *PULL_REQUEST, "login", "waiting_since", F.floor(waited / 1_000_000).cast("bigint").alias("wait_s"))


def report_evidence(status_reports: DataFrame, users: DataFrame, oc: DataFrame, items: DataFrame, jira_rows: DataFrame,
                    boards_rows: DataFrame) -> DataFrame:
    """Each monthly report with its author's pull requests and work items of that month.

    A month that does not exist, and an author without linked names, give zeros.
    """
    def month(time):
        return [F.year(time).alias("report_year"), F.month(time).alias("report_month")]

    prs = oc.groupBy("login", *month("event_ts")).agg(
        F.count_if(F.col("action") == "opened").alias("prs_opened"),
        F.count_if(F.col("action") == "closed").alias("prs_closed"))
    changed = F.coalesce("updated_at", "created_at")
    months = [rows.select(F.lit(source).alias("source"), "site", "item_id", *month(changed))
              for source, rows in (("jira", jira_rows), ("boards", boards_rows))]
    worked = months[0].unionByName(months[1]).distinct().join(
        items.select("source", "site", "item_id", "assignee_id"), ["source", "site", "item_id"]).groupBy(
        "source", "assignee_id", "report_year", "report_month").agg(F.count("*").alias("n"))
    names = users.select(F.col("email").alias("author"), "git_user_name", "jira_user_name", "boards_user_name")
    out = status_reports.select("report_id", "tenant", "author", "report_year", "report_month", "manager_status").join(
        names, "author", "left")
    when = ["report_year", "report_month"]
    out = out.join(prs.withColumnRenamed("login", "git_user_name"), ["git_user_name", *when], "left")
    for source in ("jira", "boards"):
        own = worked.filter(F.col("source") == source).select(
            F.col("assignee_id").alias(f"{source}_user_name"), *when, F.col("n").alias(f"{source}_items"))
        out = out.join(own, [f"{source}_user_name", *when], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("report_id", "tenant", "author", *when, "manager_status",
                      F.coalesce("prs_opened", zero).alias("prs_opened"), F.coalesce("prs_closed", zero).alias("prs_closed"),
                      (F.coalesce("jira_items", zero) + F.coalesce("boards_items", zero)).alias("items"))


def activity_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_windows(pulls.open_close_of(RawTables(spark, tables_dir)))


def repo_bus_factor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_bus_factor(pulls.open_close_of(RawTables(spark, tables_dir)))


def pending_pr_reviews_job(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Without ``as_of``, reviews that wait when the newest webhook is received."""
    queue = RawTables(spark, tables_dir).raw_hooks
    if as_of is None:
        newest = queue.agg(F.date_format(F.max("received_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]
        as_of = datetime.fromisoformat(newest or "1970-01-01T00:00:00+00:00")
    return pending_pr_reviews(hooks.parse_hooks(queue, "pull_request"), as_of)


def report_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return report_evidence(reports.reports_of(raw), directory.users_of(raw), pulls.open_close_of(raw),
                           work_items.items_of(raw), work_items.jira_rows_of(raw), work_items.boards_rows_of(raw))
