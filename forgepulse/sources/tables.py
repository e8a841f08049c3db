"""Declared schemas of the raw input tables, and a reader bound to one folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Schemas are always declared, never inferred, so a drifting file fails
loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, str] = {
    "raw_hooks": "hook_id bigint, received_at timestamp, message string",
    "api_responses": (
        "response_id bigint, kind string, owner string, org string, repo string, path string, "
        "status_code int, body string, fetched_at timestamp"
    ),
    "hygiene_scans": (
        "response_id bigint, scan_id bigint, kind string, owner string, org string, repo string, path string, "
        "status_code int, body string, fetched_at timestamp"
    ),
    "sign_ins": "sign_in_id bigint, provider string, signed_in_at timestamp, profile string",
    "identity_links": (
        "link_id bigint, email string, tenant string, git_user_name string, jira_user_name string, "
        "boards_user_name string, requested_at timestamp"
    ),
    "org_grants": "grant_id bigint, email string, orgs_json string, granted_at timestamp",
    "role_changes": (
        "change_id bigint, tenant string, actor string, email string, role string, op string, "
        "requested_at timestamp"
    ),
    "org_charts": "tenant string, saved_by string, saved_at timestamp, chart_json string",
    "report_changes": (
        "report_id bigint, change_seq bigint, tenant string, author string, details string, "
        "reviewers string, status int, links string, manager string, manager_comment string, "
        "manager_status int, report_year int, report_month int, report_number int, "
        "changed_by string, changed_at timestamp"
    ),
    "kudos": (
        "kudos_id bigint, tenant string, git_org string, sender string, target string, "
        "message string, sent_at timestamp"
    ),
    "watchers": "tenant string, git_org string, watcher string, target string, set_at timestamp",
    "repo_collections": "owner string, git_org string, collection string, repo string, added_at timestamp",
    "subscription_changes": (
        "subscription_id bigint, change_seq bigint, kind string, plan_id string, quantity int, "
        "details_json string, is_activated boolean, changed_at timestamp"
    ),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(RAW_SCHEMAS[name])


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw tables of one landing folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return f"{self.tables_dir.rstrip('/')}/{name}.parquet"
