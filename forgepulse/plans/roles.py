"""Tenant roles: validated, authorized grants and revokes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import norm
from forgepulse.operators.merge import pick_row
from forgepulse.plans import directory
from forgepulse.sources.tables import RawTables

ADMIN = "Admin"
REPORT_ADMIN = "MSRAdmin"


def normalized_changes(role_changes: DataFrame) -> DataFrame:
    rows = role_changes.select(
        "change_id", norm("tenant").alias("tenant"),
        F.when(F.col("actor").isNotNull(), norm("actor")).alias("actor"),
        norm("email").alias("email"), F.trim("role").alias("role"), F.lower(F.trim("op")).alias("op"),
        "requested_at")
    valid = ((F.coalesce("tenant", F.lit("")) != "") & (F.coalesce("email", F.lit("")) != "")
             & (F.coalesce("role", F.lit("")) != ""))
    return rows.withColumn("valid", valid)


def _held(changes: DataFrame) -> DataFrame:
    """Roles held after applying ``changes`` in order of ``requested_at``, then ``change_id``."""
    last = pick_row(changes, ["tenant", "email", "role"], [("requested_at", "desc"), ("change_id", "desc")],
                    ["tenant", "email", "role", "op", "requested_at"])
    return last.filter(F.col("op") == "grant").select("tenant", "email", "role",
                                                      F.col("requested_at").alias("granted_at"))


def authorize_changes(role_changes: DataFrame) -> DataFrame:
    """Decision for every change, judged against the roles held after provisioning."""
    rows = normalized_changes(role_changes)
    provisioning = rows.filter(F.col("actor").isNull() & F.col("valid"))
    admins = (_held(provisioning).filter(F.col("role") == ADMIN)
              .select("tenant", F.col("email").alias("actor"), F.lit(True).alias("_admin")))
    judged = rows.join(admins, ["tenant", "actor"], "left")
    decision = (F.when(~F.col("valid"), "invalid")
                .when(F.col("actor").isNull(), "provisioned")
                .when(F.col("_admin").isNull(), "unauthorized")
                .otherwise("accepted"))
    return judged.select("change_id", "tenant", "actor", "op", decision.alias("decision"), "email", "role",
                         "requested_at")


def apply_role_changes(role_changes: DataFrame) -> DataFrame:
    decided = authorize_changes(role_changes)
    applied = decided.filter(F.col("decision").isin("provisioned", "accepted"))
    return _held(applied)


def role_assignments(roles: DataFrame, users: DataFrame, email: str | None = None,
                     tenant: str | None = None) -> DataFrame:
    out = roles.join(users.select("email", "display_name"), "email", "left").select(
        "tenant", "email", "role", "display_name")
    if email is not None and email.strip():
        out = out.filter(F.col("email") == email.strip().lower())
    if tenant is not None and tenant.strip():
        out = out.filter(F.col("tenant") == tenant.strip().lower())
    return out


def role_flags(tenants: DataFrame, roles: DataFrame) -> DataFrame:
    pairs = (tenants.filter(F.col("org_type") == "org").select(F.col("org").alias("tenant"), "email")
             .unionByName(roles.select("tenant", "email")).distinct())
    flags = roles.groupBy("tenant", "email").agg(
        F.bool_or(F.col("role") == ADMIN).alias("is_admin"),
        F.bool_or(F.col("role") == REPORT_ADMIN).alias("is_msr_admin"))
    return pairs.join(flags, ["tenant", "email"], "left").select(
        "tenant", "email", F.coalesce("is_admin", F.lit(False)).alias("is_admin"),
        F.coalesce("is_msr_admin", F.lit(False)).alias("is_msr_admin"))


def roles_of(raw: RawTables) -> DataFrame:
    return apply_role_changes(raw.role_changes)


def flags_of(raw: RawTables) -> DataFrame:
    return role_flags(directory.assign_tenants(directory.profiles_of(raw)), roles_of(raw))


def apply_role_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles_of(RawTables(spark, tables_dir))


def authorize_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authorize_changes(RawTables(spark, tables_dir).role_changes).select(
        "change_id", "tenant", "actor", "op", "decision")


def role_assignments_job(spark: SparkSession, tables_dir: str, email=None, tenant=None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return role_assignments(roles_of(raw), directory.users_of(raw), email, tenant)


def role_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags_of(RawTables(spark, tables_dir))
