"""People and tenants: sign-in profiles, users, identity links, memberships."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import (blank_null, email_domain, fold_domain, last_path_segment, norm,
                                          norm_or_null, trim_or_null, ts_lit, vget)
from forgepulse.operators.json_parse import parse_once
from forgepulse.operators.merge import patch_columns, pick_row
from forgepulse.operators.report_date import resolve_as_of
from forgepulse.sources.tables import RawTables

# A former company domain and the tenant domain that absorbed it.
DEFAULT_DOMAIN_FOLDS = {"quarry-old.example": "quarrylabs.example"}

SITE_LIST = "array<struct<id string, url string, name string, scopes array<string>, avatarUrl string>>"


def normalize_profiles(sign_ins: DataFrame) -> DataFrame:
    """Every provider's profile mapped to one user shape; tokens are never read."""
    p = F.col("provider")
    gh, at, oi = p == "github", p == "atlassian", p == "oidc"
    ok = F.col("_v").isNotNull()

    def first_value(path: str):
        return F.try_element_at(F.try_variant_get(F.col("_v"), path, "array<struct<value string>>"), F.lit(1))["value"]

    email = (F.when(gh, first_value("$.emails"))
             .when(at, vget(F.col("_v"), "$.email"))
             .when(oi, vget(F.col("_v"), "$._json.username")))
    photo = (F.when(gh, first_value("$.photos"))
             .when(at, vget(F.col("_v"), "$.photo"))
             .when(oi, F.lit("")))
    user_name = (F.when(gh, vget(F.col("_v"), "$.username"))
                 .when(at, vget(F.col("_v"), "$.displayName"))
                 .when(oi, vget(F.col("_v"), "$._json.username")))
    pid = F.when(at, F.trim(vget(F.col("_v"), "$.id"))).otherwise(vget(F.col("_v"), "$.id"))
    return parse_once(sign_ins, "profile", "_v").select(
        "sign_in_id", "provider", "signed_in_at",
        F.when(ok, pid).alias("id"),
        F.when(ok, user_name).alias("user_name"),
        F.when(ok, vget(F.col("_v"), "$.displayName")).alias("display_name"),
        F.when(ok, F.coalesce(norm(email), F.lit(""))).alias("email"),
        F.when(ok, F.coalesce(photo, F.lit(""))).alias("photo"),
        F.when(ok, vget(F.col("_v"), "$.profileUrl")).alias("profile_url"),
    )


def upsert_users(profiles: DataFrame) -> DataFrame:
    """One current profile per email: each field is the newest non-blank value seen."""
    rows = profiles.filter(F.col("provider").isin("github", "oidc") & (F.coalesce("email", F.lit("")) != ""))
    rows = rows.select("email", "signed_in_at", "sign_in_id",
                       *[blank_null(c).alias(c) for c in ("user_name", "display_name", "profile_url", "photo")])
    patched = patch_columns(rows, ["email"], ["signed_in_at", "sign_in_id"],
                            ["user_name", "display_name", "profile_url", "photo"],
                            F.max("signed_in_at").alias("last_updated"))
    return patched.select(
        "email", "user_name", F.coalesce("display_name", F.lit("")).alias("display_name"),
        "profile_url", F.coalesce("photo", F.lit("")).alias("photo"), "last_updated")


def link_identities(users: DataFrame, identity_links: DataFrame) -> DataFrame:
    """Users with their Git, Jira and Boards names from link requests; links never create users."""
    links = identity_links.select(
        norm("email").alias("email"), "requested_at", "link_id",
        norm_or_null("git_user_name").alias("git_user_name"),
        trim_or_null("jira_user_name").alias("jira_user_name"),
        trim_or_null("boards_user_name").alias("boards_user_name"))
    names = patch_columns(links, ["email"], ["requested_at", "link_id"],
                          ["git_user_name", "jira_user_name", "boards_user_name"])
    return users.join(names, "email", "left").select(
        "email", "user_name", "display_name", "profile_url", "photo", "last_updated",
        "git_user_name", "jira_user_name", "boards_user_name")


def upsert_jira_accounts(profiles: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """One current record per Jira account, with its list of accessible sites."""
    at = profiles.filter((F.col("provider") == "atlassian") & (F.coalesce(F.trim("id"), F.lit("")) != ""))
    sites = sign_ins.filter(F.col("provider") == "atlassian").select(
        "sign_in_id",
        F.to_json(F.try_variant_get(F.try_parse_json("profile"), "$.accessibleResources", "variant")).alias("sites"))
    rows = at.join(sites, "sign_in_id", "left").withColumn("account_id", F.col("id"))
    newest = pick_row(rows, ["account_id"], [("signed_in_at", "desc"), ("sign_in_id", "desc")],
                      ["account_id", "email", "user_name", "display_name", "photo", "sites", "signed_in_at"])
    return newest.select(
        "account_id", "email", "user_name", "display_name", "photo",
        F.coalesce(F.when(F.col("sites") != "null", F.col("sites")), F.lit("[]")).alias("sites_json"),
        F.col("signed_in_at").alias("last_updated"))


def jira_sites(sign_ins: DataFrame) -> DataFrame:
    """Each Jira account's newest stored site list, one row per position; the first is the default."""
    at = parse_once(sign_ins.filter(F.col("provider") == "atlassian"), "profile", "_v")
    at = at.withColumn("account_id", F.trim(vget(F.col("_v"), "$.id"))).filter(F.col("account_id").isNotNull())
    at = at.withColumn("sites", F.try_variant_get(F.col("_v"), "$.accessibleResources", SITE_LIST))
    newest = pick_row(at, ["account_id"], [("signed_in_at", "desc"), ("sign_in_id", "desc")],
                      ["account_id", "sites"])
    exploded = newest.select("account_id", F.posexplode("sites").alias("pos", "site"))
    return exploded.select(
        "account_id", F.col("pos").cast("int").alias("pos"), F.col("site.id").alias("site_id"),
        F.col("site.url").alias("url"), F.col("site.name").alias("name"), (F.col("pos") == 0).alias("is_default"))


def assign_tenants(profiles: DataFrame, folds: dict[str, str] | None = None) -> DataFrame:
    """Company sign-in: membership of the tenant named by the (folded) email domain."""
    folds = DEFAULT_DOMAIN_FOLDS if folds is None else folds
    rows = profiles.filter((F.col("provider") == "oidc") & F.col("email").contains("@"))
    tenant = fold_domain(email_domain("email"), folds)
    return rows.select("email", tenant.alias("org")).distinct().select(
        "email", "org", F.col("org").alias("display_name"), F.lit("org").alias("org_type"))


def assign_git_orgs(org_grants: DataFrame) -> DataFrame:
    """Git org memberships from granted lists of ``{url, name}`` objects or bare names."""
    parsed = parse_once(org_grants, "orgs_json", "_j")
    elems = parsed.withColumn("_a", F.try_variant_get(F.col("_j"), "$", "array<variant>")).filter(
        F.col("_a").isNotNull())
    elems = elems.select("email", "granted_at", "grant_id", F.explode("_a").alias("e"))
    e = F.col("e")
    etype = F.schema_of_variant(e)
    is_obj = etype.startswith("OBJECT")
    is_str = etype == "STRING"
    url_org = last_path_segment(vget(e, "$.url"))
    name = vget(e, "$.name")
    org = F.when(is_obj, F.coalesce(url_org, name)).when(is_str, vget(e, "$"))
    display = F.when(is_obj, F.coalesce(name, org)).when(is_str, vget(e, "$"))
    rows = elems.select(norm("email").alias("email"), norm(org).alias("org"), display.alias("display_name"),
                        "granted_at", "grant_id").filter(F.coalesce(F.col("org"), F.lit("")) != "")
    newest = pick_row(rows, ["email", "org"], [("granted_at", "desc"), ("grant_id", "desc")],
                      ["email", "org", "display_name"])
    return newest.select("email", "org", "display_name", F.lit("git").alias("org_type"))


def tenant_activity(profiles: DataFrame, folds: dict[str, str] | None = None) -> DataFrame:
    folds = DEFAULT_DOMAIN_FOLDS if folds is None else folds
    rows = profiles.filter(F.col("email").contains("@")).withColumn(
        "tenant_id", fold_domain(email_domain("email"), folds))
    return rows.groupBy("tenant_id").agg(
        F.max("signed_in_at").alias("last_active_at"), F.count(F.lit(1)).alias("sign_ins"),
        F.countDistinct("email").alias("people"))


def user_profiles(users: DataFrame, jira_accounts: DataFrame, email_requests: DataFrame,
                  account_requests: DataFrame) -> DataFrame:
    """Profiles for a batch of requested emails (case-insensitive) and Jira account ids (exact)."""
    emails = email_requests.select(norm("email").alias("email")).distinct()
    accounts = account_requests.select("account_id").distinct()
    u = users.join(emails, "email", "left_semi").select(
        F.lit("user").alias("kind"), F.col("email").alias("id"), "display_name", "git_user_name")
    j = jira_accounts.join(accounts, "account_id", "left_semi").select(
        F.lit("jira").alias("kind"), F.col("account_id").alias("id"), "display_name",
        F.lit(None).cast("string").alias("git_user_name"))
    return u.unionByName(j)


def active_accounts(users: DataFrame, jira_accounts: DataFrame, as_of: datetime, max_age_days: int = 7) -> DataFrame:
    """Users and Jira accounts with their last sign-in and whether it is recent enough."""
    limit = F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    valid = (ts_lit(as_of) - F.col("last_updated")) <= limit
    u = users.select(F.lit("user").alias("kind"), F.col("email").alias("id"), "last_updated")
    j = jira_accounts.select(F.lit("jira").alias("kind"), F.col("account_id").alias("id"), "last_updated")
    return u.unionByName(j).withColumn("valid", valid)


def user_orgs(tenants: DataFrame, git_orgs: DataFrame) -> DataFrame:
    return tenants.unionByName(git_orgs)


def user_org_list(tenants: DataFrame, git_orgs: DataFrame, org_links: DataFrame) -> DataFrame:
    """Tenants, Git memberships and the Git orgs linked to each tenant, one row per org and type."""
    linked = tenants.join(org_links.withColumnRenamed("tenant", "org"), "org").select(
        "email", F.col("git_org").alias("org"), F.col("git_org").alias("display_name"),
        F.lit("git").alias("org_type"), F.lit(1).alias("_pref"))
    rows = (tenants.withColumn("_pref", F.lit(0))
            .unionByName(git_orgs.withColumn("_pref", F.lit(0)))
            .unionByName(linked))
    return pick_row(rows, ["email", "org", "org_type"], [("_pref", "asc"), ("display_name", "asc")],
                    ["email", "org", "display_name", "org_type"])


def user_org_details(org_list: DataFrame, requests: DataFrame) -> DataFrame:
    req = requests.select(norm("email").alias("_e"), norm("org").alias("_o")).distinct()
    return org_list.join(req, (norm("email") == F.col("_e")) & (norm("org") == F.col("_o")), "left_semi")


def tenant_users(tenants: DataFrame, users: DataFrame, tenant: str | None = None) -> DataFrame:
    members = tenants.filter(F.col("org_type") == "org").select(F.col("org").alias("tenant"), "email")
    out = members.join(users, "email").select("tenant", "email", "display_name", "photo", "git_user_name")
    if tenant and tenant.strip():
        out = out.filter(F.col("tenant") == tenant.strip().lower())
    return out


def all_tenant_users(tenants: DataFrame, users: DataFrame) -> DataFrame:
    members = tenants.filter(F.col("org_type") == "org").select(F.col("org").alias("tenant"), "email")
    u = users.select("email", "display_name", "photo", "git_user_name", F.lit(True).alias("has_profile"))
    return members.join(u, "email", "left").select(
        "tenant", "email", "display_name", "photo", "git_user_name",
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"))


# ---- building blocks over a tables folder -------------------------------------------

def profiles_of(raw: RawTables) -> DataFrame:
    return normalize_profiles(raw.sign_ins)


def users_of(raw: RawTables) -> DataFrame:
    return link_identities(upsert_users(profiles_of(raw)), raw.identity_links)


def jira_accounts_of(raw: RawTables) -> DataFrame:
    return upsert_jira_accounts(profiles_of(raw), raw.sign_ins)


def normalize_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles_of(RawTables(spark, tables_dir))


def upsert_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_users(profiles_of(RawTables(spark, tables_dir)))


def link_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_of(RawTables(spark, tables_dir))


def upsert_jira_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jira_accounts_of(RawTables(spark, tables_dir))


def jira_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jira_sites(RawTables(spark, tables_dir).sign_ins)


def assign_tenants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_tenants(profiles_of(RawTables(spark, tables_dir)))


def assign_git_orgs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_git_orgs(RawTables(spark, tables_dir).org_grants)


def tenant_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenant_activity(profiles_of(RawTables(spark, tables_dir)))


def active_accounts_job(spark: SparkSession, tables_dir: str, as_of=None, max_age_days: int = 7) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    sign_ins = raw.sign_ins
    as_of = resolve_as_of(sign_ins, "signed_in_at", as_of)
    before = sign_ins.filter(F.col("signed_in_at") < ts_lit(as_of))
    profiles = normalize_profiles(before)
    return active_accounts(upsert_users(profiles), upsert_jira_accounts(profiles, before), as_of, max_age_days)


def tenant_users_job(spark: SparkSession, tables_dir: str, tenant: str | None = None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return tenant_users(assign_tenants(profiles_of(raw)), users_of(raw), tenant)


def all_tenant_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return all_tenant_users(assign_tenants(profiles_of(raw)), users_of(raw))


def user_org_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from forgepulse.plans import ingest
    raw = RawTables(spark, tables_dir)
    profiles = profiles_of(raw)
    return user_org_list(assign_tenants(profiles), assign_git_orgs(raw.org_grants),
                         ingest.ingest_org_links(raw.api_responses))
