"""How far tenants have come with on-boarding, and names that people could still connect."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import norm, norm_or_null
from forgepulse.plans import directory, hierarchy, ingest, pulls, roles
from forgepulse.sources.tables import RawTables

EVIDENCE = ("sign_in", "email", "name")  # strongest first


def tenant_onboarding(org_links: DataFrame, repos: DataFrame, backfill: DataFrame, coverage: DataFrame,
                      tenants: DataFrame, users: DataFrame, held_roles: DataFrame, charts: DataFrame) -> DataFrame:
    """Per tenant what is set up, and the first step that is not."""
    links = org_links.select(norm("tenant").alias("tenant"), "git_org").distinct()
    hydrated = repos.select("git_org").distinct().join(backfill.select("git_org").distinct(), "git_org").withColumn(
        "hydrated", F.lit(1))
    hooked = coverage.filter("covered").select("git_org", F.lit(1).alias("hooked"))
    orgs = links.join(hydrated, "git_org", "left").join(hooked, "git_org", "left").groupBy("tenant").agg(
        F.count("*").alias("git_orgs"), F.count("hydrated").alias("hydrated_orgs"), F.count("hooked").alias("hooked_orgs"))
    named = F.coalesce("git_user_name", "jira_user_name", "boards_user_name")
    people = tenants.select(norm("org").alias("tenant"), "email").distinct().join(
        users.select("email", named.alias("name")), "email", "left").groupBy("tenant").agg(
        F.count("*").alias("members"), F.count("name").alias("connected"))
    admins = held_roles.filter(F.col("role") == roles.ADMIN).groupBy(norm("tenant").alias("tenant")).agg(
        F.count_distinct("email").alias("admins"))
    charted = charts.groupBy(norm("tenant").alias("tenant")).agg(F.max(F.col("node_count") > 0).alias("has_chart"))
    every = held_roles.select(norm("tenant").alias("tenant")).distinct()
    out = reduce(lambda left, right: left.join(right, "tenant", "full_outer"), [every, orgs, people, admins, charted])
    counts = ["git_orgs", "hydrated_orgs", "hooked_orgs", "members", "connected", "admins"]
    out = out.filter(F.col("tenant").isNotNull()).select(
        "tenant", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("has_chart", F.lit(False)).alias("has_chart"))
    step = (F.when(F.col("git_orgs") == 0, "link").when(F.col("hydrated_orgs") < F.col("git_orgs"), "hydrate")
            .when(F.col("members") == 0, "login").when(F.col("connected") == 0, "connect")
            .when(F.col("admins") == 0, "admin").when(~F.col("has_chart"), "chart"))
    return out.withColumn("next_step", step)


def _free(candidates: DataFrame, users: DataFrame, kind: str) -> DataFrame:
    """Candidates (``email, name, evidence``) whose name nobody holds, each with its strongest evidence."""
    held = users.select(F.col(f"{kind}_user_name").alias("name")).filter(F.col("name").isNotNull())
    best = candidates.filter(F.trim(F.coalesce("name", F.lit(""))) != "").groupBy("email", "name").agg(
        F.min("evidence").alias("evidence"))
    names = F.array(*[F.lit(e) for e in EVIDENCE])
    return best.join(held, "name", "left_anti").select("email", F.lit(kind).alias("kind"), "name",
                                                       F.get(names, F.col("evidence")).alias("evidence"))


def propose_identity_links(users: DataFrame, profiles: DataFrame, developers: DataFrame, org_links: DataFrame,
                           tenants: DataFrame, jira_accounts: DataFrame, jira_users: DataFrame) -> DataFrame:
    """Free Git and Jira names for people without one: from sign-ins, equal emails, or equal names in their tenant."""
    people = users.withColumn("email_key", norm_or_null("email"))
    member = tenants.select(norm_or_null("email").alias("email_key"), F.col("org").alias("tenant")).distinct()

    def matches(missing: str, other: DataFrame, keys: list[str], evidence: int, with_tenant: bool = False) -> DataFrame:
        wanting = people.filter(F.col(missing).isNull()).select("email", "email_key",
                                                                norm_or_null("display_name").alias("label"))
        wanting = wanting.join(member, "email_key") if with_tenant else wanting
        return wanting.join(other.dropna(subset=keys), keys).select("email", "name", F.lit(evidence).alias("evidence"))

    signed = profiles.filter(F.col("provider") == "github").select(
        norm_or_null("email").alias("email_key"), norm_or_null("user_name").alias("name"))
    listed = developers.select("git_org", norm_or_null("email").alias("email_key"), F.col("login").alias("name"),
                               norm_or_null("name").alias("label"))
    in_tenant = listed.join(org_links, "git_org").select("tenant", "label", "name").distinct()
    git = [matches("git_user_name", signed, ["email_key"], 0),
           matches("git_user_name", listed.select("email_key", "name"), ["email_key"], 1),
           matches("git_user_name", in_tenant, ["tenant", "label"], 2, with_tenant=True)]
    accounts = jira_accounts.select(norm_or_null("email").alias("email_key"), F.col("account_id").alias("name"))
    seen = jira_users.select(norm_or_null("owner_id").alias("email_key"), F.col("account_id").alias("name"),
                             norm_or_null("display_name").alias("label")).join(member, "email_key")
    jira = [matches("jira_user_name", accounts, ["email_key"], 0),
            matches("jira_user_name", seen.select("tenant", "label", "name").distinct(), ["tenant", "label"], 2,
                    with_tenant=True)]
    return _free(reduce(DataFrame.unionByName, git), users, "git").unionByName(
        _free(reduce(DataFrame.unionByName, jira), users, "jira"))


def tenant_onboarding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    api, held = raw.api_responses, roles.apply_role_changes(raw.role_changes)
    profiles = directory.normalize_profiles(raw.sign_ins)
    return tenant_onboarding(
        ingest.ingest_org_links(api), ingest.ingest_repos(api), pulls.backfill_prs(api), ingest.hook_coverage(api),
        directory.assign_tenants(profiles), directory.users_of(raw), held,
        hierarchy.current_org_charts(raw.org_charts, held))


def propose_identity_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    api, profiles = raw.api_responses, directory.normalize_profiles(raw.sign_ins)
    return propose_identity_links(
        directory.users_of(raw), profiles, ingest.ingest_developers(api), ingest.ingest_org_links(api),
        directory.assign_tenants(profiles), directory.upsert_jira_accounts(profiles, raw.sign_ins),
        ingest.ingest_jira_users(api))
