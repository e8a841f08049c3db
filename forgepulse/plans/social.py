"""Watchers, kudos, repository collections and marketplace subscriptions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import in_window, norm
from forgepulse.operators.merge import patch_columns
from forgepulse.operators.ranking import rank_within
from forgepulse.operators.report_date import resolve_as_of
from forgepulse.plans import pulls
from forgepulse.sources.tables import RawTables

KUDOS_COLUMNS = ["kudos_id", "tenant", "git_org", "sender", "target", "message", "sent_at"]


def add_watchers(watchers: DataFrame) -> DataFrame:
    rows = watchers.select(norm("tenant").alias("tenant"), norm("git_org").alias("git_org"),
                           norm("watcher").alias("watcher"), norm("target").alias("target"), "set_at")
    return rows.groupBy("tenant", "git_org", "watcher", "target").agg(F.min("set_at").alias("first_set_at"))


def add_kudos(kudos: DataFrame) -> DataFrame:
    rows = kudos.dropDuplicates(["kudos_id"])
    return rows.select("kudos_id", norm("tenant").alias("tenant"), norm("git_org").alias("git_org"),
                       norm("sender").alias("sender"), norm("target").alias("target"), "message", "sent_at")


def _filter_eq(df: DataFrame, column: str, value: str | None) -> DataFrame:
    if value is not None and value.strip():
        return df.filter(F.col(column) == value.strip().lower())
    return df


def org_watchers(pairs: DataFrame, tenant=None, git_org=None) -> DataFrame:
    return _filter_eq(_filter_eq(pairs, "tenant", tenant), "git_org", git_org)


def org_kudos(kudos: DataFrame, tenant=None, git_org=None) -> DataFrame:
    rows = _filter_eq(_filter_eq(kudos, "tenant", tenant), "git_org", git_org)
    return rows.select(*KUDOS_COLUMNS).orderBy(F.col("sent_at").desc(), F.col("kudos_id").asc())


def user_kudos(kudos: DataFrame, target=None) -> DataFrame:
    return _filter_eq(kudos, "target", target).select("target", "kudos_id", "sender", "tenant", "git_org",
                                                      "message", "sent_at")


def kudos_leaderboard(kudos: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    rows = kudos.filter(in_window("sent_at", as_of, days) & (F.col("sender") != F.col("target")))
    agg = rows.groupBy("tenant", "target").agg(F.count(F.lit(1)).alias("received"),
                                              F.countDistinct("sender").alias("senders"))
    return rank_within(agg, ["tenant"], [F.col("received").desc(), F.col("target").asc()]).select(
        "tenant", "target", "received", "senders", "rank")


def watcher_feed(pairs: DataFrame, oc: DataFrame, as_of: datetime, days: int = 1) -> DataFrame:
    """Pull requests that watched people opened or closed in the window, one row per watcher and event."""
    recent = oc.filter(in_window("event_ts", as_of, days)).select(
        "git_org", F.col("login").alias("target"), "repo", "pr_number", "action", "display_name", "event_ts")
    return pairs.join(recent, ["git_org", "target"]).select(
        "tenant", "watcher", "git_org", "repo", "pr_number", "action", F.col("target").alias("login"),
        "display_name", "event_ts")


def repo_collections(collections: DataFrame, owner=None, git_org=None, collection=None) -> DataFrame:
    rows = collections.select(norm("owner").alias("owner"), norm("git_org").alias("git_org"),
                              norm("collection").alias("collection"), "repo")
    rows = _filter_eq(_filter_eq(_filter_eq(rows, "owner", owner), "git_org", git_org), "collection", collection)
    agg = rows.groupBy("owner", "git_org", "collection").agg(F.sort_array(F.collect_set("repo")).alias("repos"))
    return agg.withColumn("n", F.size("repos").cast("int"))


def subscription_state(changes: DataFrame) -> DataFrame:
    rows = changes.dropDuplicates(["subscription_id", "change_seq"])
    patched = patch_columns(rows, ["subscription_id"], ["change_seq"],
                            ["plan_id", "quantity", "details_json", "is_activated"],
                            F.min_by("changed_at", "change_seq").alias("created_at"),
                            F.max("changed_at").alias("updated_at"))
    return patched.select(
        "subscription_id", "plan_id", "quantity", "details_json",
        F.coalesce("is_activated", F.lit(False)).alias("is_activated"), "created_at", "updated_at")


def add_watchers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_watchers(RawTables(spark, tables_dir).watchers)


def add_kudos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_kudos(RawTables(spark, tables_dir).kudos)


def watcher_feed_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return watcher_feed(add_watchers(raw.watchers), pulls.open_close_of(raw), pulls.report_date(raw, as_of), days)


def org_watchers_job(spark: SparkSession, tables_dir: str, tenant=None, git_org=None) -> DataFrame:
    return org_watchers(add_watchers(RawTables(spark, tables_dir).watchers), tenant, git_org)


def org_kudos_job(spark: SparkSession, tables_dir: str, tenant=None, git_org=None) -> DataFrame:
    return org_kudos(add_kudos(RawTables(spark, tables_dir).kudos), tenant, git_org)


def user_kudos_job(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    return user_kudos(add_kudos(RawTables(spark, tables_dir).kudos), target)


def kudos_leaderboard_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return kudos_leaderboard(add_kudos(raw.kudos), resolve_as_of(raw.kudos, "sent_at", as_of), days)


def repo_collections_job(spark: SparkSession, tables_dir: str, owner=None, git_org=None, collection=None) -> DataFrame:
    return repo_collections(RawTables(spark, tables_dir).repo_collections, owner, git_org, collection)


def subscription_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_state(RawTables(spark, tables_dir).subscription_changes)
