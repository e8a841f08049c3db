"""Landed API responses: repositories, members, org links, Jira directories,
ingest failures and webhook coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import last_path_segment, log_message, norm, norm_or_null, parse_ts, trim_or_null
from forgepulse.operators.merge import pick_row
from forgepulse.sources.tables import RawTables

REPO_NODES = ("array<struct<id string, name string, isDisabled boolean, isArchived boolean, description string, "
              "homepageUrl string, createdAt string>>")
MEMBER_NODES = "array<struct<name string, login string, email string, avatarUrl string>>"
ORG_NODES = "array<struct<name string, url string>>"
JIRA_USERS = "array<struct<accountId string, displayName string, avatarUrls map<string,string>, self string>>"

# Short tags of each response kind in the ingest status log.
KIND_TAGS = {"repositories": "REPO", "members": "DEV", "organizations": "ORG", "pull_requests": "PR",
             "jira_users": "JIRAUSER", "hooks": "HOOK", "file": "FILE", "branch_protection": "PROTECTION"}
# Kinds whose 404 is an answer ("no such file", "not protected"), not a failure.
KINDS_WITH_404_ANSWERS = ("file", "branch_protection", "hooks")


def _ok_pages(api: DataFrame, kind: str) -> DataFrame:
    return api.filter((F.col("kind") == kind) & (F.col("status_code") == 200))


def _nodes(api: DataFrame, kind: str, path: str, typ: str) -> DataFrame:
    pages = _ok_pages(api, kind)
    nodes = F.try_variant_get(F.try_parse_json("body"), path, typ)
    return pages.select("response_id", "org", "owner", "path", "fetched_at", F.explode(nodes).alias("n"))


def ingest_repos(api: DataFrame) -> DataFrame:
    rows = _nodes(api, "repositories", "$.data.organization.repositories.nodes", REPO_NODES)
    rows = rows.select(norm("org").alias("git_org"), F.col("n.id").alias("repo_id"), F.col("n.name").alias("repo"),
                       F.substring(F.col("n.description"), 1, 199).alias("description"),
                       F.col("n.homepageUrl").alias("home_page"),
                       F.to_date(parse_ts(F.col("n.createdAt"))).alias("created_on"),
                       F.col("n.isArchived").alias("is_archived"), F.col("n.isDisabled").alias("is_disabled"),
                       "fetched_at", "response_id").filter(F.col("repo_id").isNotNull())
    cols = ["git_org", "repo_id", "repo", "description", "home_page", "created_on", "is_archived", "is_disabled"]
    return pick_row(rows, ["git_org", "repo_id"], [("fetched_at", "desc"), ("response_id", "desc")], cols)


def ingest_developers(api: DataFrame) -> DataFrame:
    rows = _nodes(api, "members", "$.data.organization.membersWithRole.nodes", MEMBER_NODES)
    rows = rows.select(norm("org").alias("git_org"), norm_or_null(F.col("n.login")).alias("login"),
                       F.col("n.name").alias("name"), norm_or_null(F.col("n.email")).alias("email"),
                       F.col("n.avatarUrl").alias("avatar_url"), "fetched_at", "response_id")
    rows = rows.filter(F.col("login").isNotNull())
    cols = ["git_org", "login", "name", "email", "avatar_url"]
    return pick_row(rows, ["git_org", "login"], [("fetched_at", "desc"), ("response_id", "desc")], cols)


def ingest_org_links(api: DataFrame) -> DataFrame:
    rows = _nodes(api, "organizations", "$.data.viewer.organizations.nodes", ORG_NODES)
    rows = rows.select(norm("org").alias("tenant"), norm(last_path_segment(F.col("n.url"))).alias("git_org"))
    return rows.filter(F.col("git_org").isNotNull() & (F.col("git_org") != "")).distinct()


def ingest_jira_users(api: DataFrame) -> DataFrame:
    pages = _ok_pages(api, "jira_users")
    users = F.try_variant_get(F.try_parse_json("body"), "$", JIRA_USERS)
    rows = pages.select("response_id", "owner", "path", "fetched_at", F.explode(users).alias("u"))
    site = F.regexp_extract("path", r"site:([^/]*)", 1)
    rows = rows.select(norm("owner").alias("owner_id"), F.when(site != "", site).alias("site_id"),
                       trim_or_null(F.col("u.accountId")).alias("account_id"),
                       F.col("u.displayName").alias("display_name"), F.col("u.avatarUrls").alias("avatar_urls"),
                       F.col("u.self").alias("url"), "fetched_at", "response_id")
    rows = rows.filter(F.col("account_id").isNotNull())
    cols = ["owner_id", "site_id", "account_id", "display_name", "avatar_urls", "url"]
    return pick_row(rows, ["owner_id", "site_id", "account_id"], [("fetched_at", "desc"), ("response_id", "desc")],
                    cols)


def ingest_status_log(api: DataFrame) -> DataFrame:
    """One log row per failed fetch."""
    failed = (F.col("status_code") != 200) & ~(
        (F.col("status_code") == 404) & F.col("kind").isin(*KINDS_WITH_404_ANSWERS))
    tag = F.lit(None).cast("string")
    for kind, t in KIND_TAGS.items():
        tag = F.when(F.col("kind") == kind, F.lit(t)).otherwise(tag)
    status = F.concat(F.lit("GET-"), F.coalesce(tag, F.upper("kind")), F.lit("-FAIL-"), F.substring("org", 1, 20))
    return api.filter(failed).select(
        "response_id", norm(F.substring_index("owner", "@", -1)).alias("tenant_id"), status.alias("status"),
        log_message("body").alias("message"), F.col("fetched_at").alias("logged_at"))


def hook_coverage(api: DataFrame) -> DataFrame:
    rows = api.filter(F.col("kind") == "hooks").withColumn("git_org", norm("org"))
    latest = pick_row(rows, ["git_org"], [("fetched_at", "desc"), ("response_id", "desc")],
                      ["git_org", "status_code", "body", "fetched_at"])
    listing = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    covered = (F.col("status_code") == 200) & F.coalesce(F.size(listing) > 0, F.lit(False))
    return latest.select("git_org", covered.alias("covered"), "status_code", F.col("fetched_at").alias("checked_at"))


def org_repos(repos: DataFrame, git_org: str | None = None) -> DataFrame:
    rows = repos
    if git_org is not None and git_org.strip():
        rows = rows.filter(F.col("git_org") == git_org.strip().lower())
    return rows.select("git_org", "repo_id", "repo", "description", "home_page", "created_on")


def org_developers(devs: DataFrame, git_org: str | None = None) -> DataFrame:
    rows = devs
    if git_org is not None and git_org.strip():
        rows = rows.filter(F.col("git_org") == git_org.strip().lower())
    return rows.select("git_org", "login", "name", "email", "avatar_url").dropDuplicates(["git_org", "login"])


def site_users(jira_users: DataFrame, owner_id: str | None = None, site_id: str | None = None) -> DataFrame:
    rows = jira_users
    if owner_id is not None and owner_id.strip():
        rows = rows.filter(F.col("owner_id") == owner_id.strip().lower())
    if site_id is not None and site_id != "":
        rows = rows.filter(F.col("site_id") == site_id)
    return rows.select("owner_id", "site_id", "account_id", "display_name", "url")


# ---- entry points over a tables folder -------------------------------------------

def ingest_repos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_repos(RawTables(spark, tables_dir).api_responses)


def ingest_developers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_developers(RawTables(spark, tables_dir).api_responses)


def ingest_org_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_org_links(RawTables(spark, tables_dir).api_responses)


def ingest_jira_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_jira_users(RawTables(spark, tables_dir).api_responses)


def ingest_status_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_status_log(RawTables(spark, tables_dir).api_responses)


def hook_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hook_coverage(RawTables(spark, tables_dir).api_responses)


def org_repos_job(spark: SparkSession, tables_dir: str, git_org: str | None = None) -> DataFrame:
    return org_repos(ingest_repos(RawTables(spark, tables_dir).api_responses), git_org)


def org_developers_job(spark: SparkSession, tables_dir: str, git_org: str | None = None) -> DataFrame:
    return org_developers(ingest_developers(RawTables(spark, tables_dir).api_responses), git_org)


def site_users_job(spark: SparkSession, tables_dir: str, owner_id=None, site_id=None) -> DataFrame:
    return site_users(ingest_jira_users(RawTables(spark, tables_dir).api_responses), owner_id, site_id)
