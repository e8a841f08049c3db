"""Monthly status reports: current state, audit trail, review queues,
read entitlements and column protection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import norm, rating_label, split_people, ts_lit
from forgepulse.operators.merge import pick_row
from forgepulse.operators.report_date import resolve_as_of
from forgepulse.plans import hierarchy, roles
from forgepulse.sources.tables import RawTables

ANY_STATUS = 99

REPORT_COLUMNS = ["report_id", "tenant", "author", "details", "reviewers", "status", "links", "manager",
                  "manager_comment", "manager_status", "report_year", "report_month", "report_number",
                  "created_at", "updated_at"]


def distinct_changes(report_changes: DataFrame) -> DataFrame:
    """Each save once; a save recorded twice is an identical row."""
    return report_changes.dropDuplicates(["report_id", "change_seq"])


def upsert_status_reports(report_changes: DataFrame) -> DataFrame:
    rows = distinct_changes(report_changes)
    latest = pick_row(rows, ["report_id"], [("change_seq", "desc")], rows.columns)
    created = rows.groupBy("report_id").agg(F.min("changed_at").alias("created_at"))
    out = latest.join(created, "report_id")
    return out.select(
        "report_id", norm("tenant").alias("tenant"), norm("author").alias("author"), "details",
        split_people("reviewers").alias("reviewers"), "status", "links", norm("manager").alias("manager"),
        "manager_comment", "manager_status", "report_year", "report_month", "report_number", "created_at",
        F.col("changed_at").alias("updated_at"))


def report_audit(report_changes: DataFrame) -> DataFrame:
    rows = distinct_changes(report_changes)
    last = rows.groupBy("report_id").agg(F.max("change_seq").alias("_last"))
    return rows.join(last, "report_id").select(
        "report_id", "change_seq", norm("changed_by").alias("changed_by"), "changed_at",
        (F.col("change_seq") == F.col("_last")).alias("is_last"))


def report_history(report_changes: DataFrame) -> DataFrame:
    rows = distinct_changes(report_changes).withColumn("_r", split_people("reviewers"))
    return rows.select("report_id", "change_seq", F.explode_outer(
        F.when(F.size("_r") > 0, F.col("_r"))).alias("reviewer"),
        "status", "manager_status", F.lower("changed_by").alias("changed_by"), "changed_at")


def review_queue(reports: DataFrame, flags: DataFrame, status: int = ANY_STATUS, user_filter: str | None = None,
                 date_filter: datetime | None = None) -> DataFrame:
    rows = reports
    if status != ANY_STATUS:
        rows = rows.filter(F.col("status") == status)
    if user_filter is not None and user_filter.strip():
        rows = rows.filter(F.col("author") == user_filter.strip().lower())
    if date_filter is not None:
        rows = rows.filter(F.col("created_at") >= ts_lit(date_filter))
    cols = ["report_id", "tenant", "author", "status", "created_at"]
    named = (rows.select(*cols, F.explode("reviewers").alias("viewer"))
             .unionByName(rows.filter(F.col("manager").isNotNull()).select(*cols, F.col("manager").alias("viewer"))))
    if status == ANY_STATUS:
        admins = flags.filter("is_msr_admin").select("tenant", F.col("email").alias("viewer"))
        named = named.unionByName(rows.join(admins, "tenant").select(*cols, "viewer"))
    return named.dropDuplicates(["viewer", "report_id"]).select("viewer", *cols)


def visible_reports(reports: DataFrame, flags: DataFrame, closure: DataFrame) -> DataFrame:
    """Who may read which report: its author, a manager above the author, or the tenant's report admin.

    Three equi-join branches, unioned and reduced to the strongest reason per
    pair; there is no OR-join.
    """
    base = reports.select("report_id", "tenant", "author")
    author = base.select(F.col("author").alias("viewer"), "report_id", F.lit(1).alias("_p"))
    managers = base.join(closure.select("tenant", F.col("descendant").alias("author"),
                                        F.col("ancestor").alias("viewer")), ["tenant", "author"]).select(
        "viewer", "report_id", F.lit(2).alias("_p"))
    admins = flags.filter("is_msr_admin").select("tenant", F.col("email").alias("viewer"))
    admin = base.join(admins, "tenant").select("viewer", "report_id", F.lit(3).alias("_p"))
    rows = author.unionByName(managers).unionByName(admin)
    best = rows.groupBy("viewer", "report_id").agg(F.min("_p").alias("_p"))
    reason = F.when(F.col("_p") == 1, "author").when(F.col("_p") == 2, "manager").otherwise("admin")
    return best.select("viewer", "report_id", reason.alias("reason"))


def reports_by_id(reports: DataFrame, visible: DataFrame, requests: DataFrame) -> DataFrame:
    req = requests.select(norm("viewer").alias("viewer"), "report_id").distinct()
    allowed = req.join(visible.select("viewer", "report_id"), ["viewer", "report_id"], "left_semi")
    return allowed.join(reports.select("report_id", "author", "status", "details"), "report_id").select(
        "viewer", "report_id", "author", "status", "details")


def user_reports(reports: DataFrame, author: str | None = None) -> DataFrame:
    rows = reports
    if author is not None and author.strip():
        rows = rows.filter(F.col("author") == author.strip().lower())
    return rows.select("author", "report_id", "report_year", "report_month", "report_number", "status",
                       "manager_status", rating_label("manager_status").alias("rating"))


def review_backlog(reports: DataFrame, as_of: datetime) -> DataFrame:
    rows = reports.filter(F.col("manager_status").isNull() & (F.col("created_at") < ts_lit(as_of)))
    rows = rows.select("tenant", "report_id", "created_at", F.explode("reviewers").alias("reviewer"))
    agg = rows.groupBy("tenant", "reviewer").agg(F.countDistinct("report_id").alias("pending"),
                                                F.min("created_at").alias("oldest_created_at"))
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("oldest_created_at")) / F.lit(86_400_000_000))
    return agg.withColumn("max_age_days", age.cast("int"))


def protect_columns(reports: DataFrame, key: bytes | str) -> DataFrame:
    """AES-GCM encryption of report details under a tenant-held key (fresh random IV per value)."""
    key_bytes = key.encode("utf-8") if isinstance(key, str) else key
    if len(key_bytes) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    k = F.lit(bytearray(key_bytes))
    enc = F.aes_encrypt(F.col("details").cast("binary"), k, F.lit("GCM"), F.lit("DEFAULT"))
    return reports.select("report_id", F.when(F.col("details").isNotNull(), enc).alias("details_enc"))


def reveal_columns(protected: DataFrame, key: bytes | str) -> DataFrame:
    """Inverse of :func:`protect_columns`; a wrong key gives null, never text."""
    key_bytes = key.encode("utf-8") if isinstance(key, str) else key
    k = F.lit(bytearray(key_bytes))
    dec = F.try_aes_decrypt(F.col("details_enc"), k, F.lit("GCM"), F.lit("DEFAULT"))
    return protected.select("report_id", dec.cast("string").alias("details"))


# ---- building blocks over a tables folder -------------------------------------------

def reports_of(raw: RawTables) -> DataFrame:
    return upsert_status_reports(raw.report_changes)


def visible_of(raw: RawTables) -> DataFrame:
    return visible_reports(reports_of(raw), roles.flags_of(raw), hierarchy.reports_to(hierarchy.edges_of(raw)))


def upsert_status_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_of(RawTables(spark, tables_dir))


def report_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_audit(RawTables(spark, tables_dir).report_changes)


def report_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_history(RawTables(spark, tables_dir).report_changes)


def review_queue_job(spark: SparkSession, tables_dir: str, status: int = ANY_STATUS, user_filter=None,
                     date_filter=None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return review_queue(reports_of(raw), roles.flags_of(raw), status, user_filter, date_filter)


def visible_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visible_of(RawTables(spark, tables_dir))


def user_reports_job(spark: SparkSession, tables_dir: str, author=None) -> DataFrame:
    return user_reports(reports_of(RawTables(spark, tables_dir)), author)


def review_backlog_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return review_backlog(reports_of(raw), resolve_as_of(raw.report_changes, "changed_at", as_of))
