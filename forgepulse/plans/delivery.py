"""Health of webhook delivery: how late hooks arrive, and which repositories lost some."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import parse_ts, vget
from forgepulse.operators.merge import pick_row
from forgepulse.plans import hooks, pulls
from forgepulse.sources.tables import RawTables


def hook_delivery_latency(parsed: DataFrame) -> DataFrame:
    """Whole seconds from a pull request's change to the receipt of its hook, per Git org and day of receipt.

    Equal bodies count once, at their first receipt. Quantiles are exact: the
    smallest delay that the given share of hooks does not exceed. They are read
    from counts per distinct delay, so a busy org sends no hooks to one task.
    """
    timed = parsed.withColumn("message_sha", F.sha2("message", 256)).withColumn(
        "changed_at", parse_ts(vget(F.col("v"), "$.pull_request.updated_at")))
    rows = hooks.shred_pr(timed, carry=("message_sha", "changed_at")).filter(
        F.col("git_org").isNotNull() & F.col("changed_at").isNotNull())
    first = rows.groupBy("message_sha", "git_org", "changed_at").agg(F.min("received_at").alias("received_at"))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)).cast("bigint")
    counts = first.groupBy("git_org", F.to_date("received_at").alias("day"), delay.alias("delay")).agg(
        F.count("*").alias("n"))
    group = Window.partitionBy("git_org", "day")
    ranked = counts.select("*", F.sum("n").over(group).alias("total"), F.sum("n").over(
        group.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))

    def quantile(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay")))

    return ranked.groupBy("git_org", "day").agg(F.sum("n").alias("hooks"), quantile(50).alias("p50_s"),
                                                quantile(95).alias("p95_s"), F.max("delay").alias("max_s"))


def webhook_gaps(pages: DataFrame, hook_rows: DataFrame) -> DataFrame:
    """Per repository on landed pages: its pull requests, those that hooks should have told of, and missed events.

    A pull request is due when it was created at or after its org's first hook.
    """
    key = ["git_org", "repo", "pr_number"]
    newest = pick_row(pages.dropna(subset=key), key, [("fetched_at", "desc"), ("response_id", "desc"), ("pos", "desc")],
                      [*key, "state", "created_at"])
    seen = hook_rows.dropna(subset=key).groupBy(*key).agg(
        F.max(F.coalesce(F.col("action") == "opened", F.lit(False))).alias("opened"),
        F.max(F.coalesce(F.col("action") == "closed", F.lit(False))).alias("closed"),
        F.min("received_at").alias("first"))
    since = seen.groupBy("git_org").agg(F.min("first").alias("since"))
    met = newest.join(seen.drop("first"), key, "left").join(since, "git_org", "left")
    due = F.coalesce(F.col("created_at") >= F.col("since"), F.lit(False))
    no_open = ~F.coalesce("opened", F.lit(False))
    no_close = F.col("state").isin("closed", "merged") & ~F.coalesce("closed", F.lit(False))
    return met.groupBy("git_org", "repo").agg(
        F.count("*").alias("prs"), F.count(F.when(due, 1)).alias("due"),
        F.count(F.when(due & no_open, 1)).alias("missed_opens"),
        F.count(F.when(due & no_close, 1)).alias("missed_closes"))


def hook_delivery_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hook_delivery_latency(hooks.parse_hooks(RawTables(spark, tables_dir).raw_hooks, "pull_request"))


def webhook_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return webhook_gaps(pulls.backfill_prs(raw.api_responses), hooks.shred_pr(hooks.parse_hooks(raw.raw_hooks, "pull_request")))
