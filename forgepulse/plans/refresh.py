"""Scheduled whole runs: the hook ingest job and the full refresh.

Every job writes its table into the warehouse (see ``forgepulse.sources.warehouse``).
Change histories are kept as logs that only grow, and current tables are made from
the logs, so inputs may come in any portions and any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.plans import directory, hierarchy, hooks, hygiene, ingest, loads, reports, roles, social
from forgepulse.sources.tables import RawTables
from forgepulse.sources.warehouse import Warehouse


def ingest_hooks(store: Warehouse, raw_hooks: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Route and shred every queued hook; keep ``pr_events``, ``work_items``, ``hook_rejects`` and the ledger current.

    Returns the ledger of all inputs so far.
    """
    staged = loads.stage_hooks(store, raw_hooks)
    loads.add_changes(store, staged, api_responses)
    prs = loads.pull_request_changes(staged, api_responses).select(*loads.PULL_REQUEST).distinct()
    loads.merge_pull_requests(store, store.read("pr_changes"), prs)
    loads.merge_opens_and_closes(store, prs)
    loads.merge_work_items(store, store.read("jira_changes"), store.read("boards_changes"),
                           loads.work_item_keys(*loads.work_item_changes(staged)))
    received = F.to_date("received_at")
    store.append("hook_rejects", staged["rejects"].withColumn("day", received), ["hook_id"], "day")
    return store.append("hook_ledger", staged["ledger"].withColumn("day", received), ["hook_id"],
                        "day").drop("day")


def ingest_hooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return ingest_hooks(loads.warehouse_of(spark, tables_dir, "hooks"), raw.raw_hooks, raw.api_responses)


def refresh_all(store: Warehouse, raw: RawTables) -> DataFrame:
    """Bring every current table up to date in dependency order; one row per table with its row count.

    Users, roles, charts and reports come from the logs of all inputs so far. Directories that the
    landed pages list (``repos``, ``developers``, ``org_links``, ``jira_users``) keep the rows of
    earlier inputs; the tables named after their job hold what this input gives.
    """
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
        counts.append((name, store.replace(name, df)))
        if rejects is not None:
            store.replace(f"{name}_rejects", rejects)
        return store.read(name)

    def log(name: str, df: DataFrame, keys: list[str], time: str) -> DataFrame:
        return store.append(name, df.withColumn("day", F.to_date(time)), keys, "day").drop("day")

    ledger = ingest_hooks(store, raw.raw_hooks, raw.api_responses)
    counts += [("ingest_hooks", ledger.count()), ("merge_pr_events", store.read("pr_events").count())]
    log("landed_hooks", hooks.land_hooks(raw.raw_hooks).drop("received_date"), ["hook_id"], "received_at")
    api = raw.api_responses
    log("status_log", ingest.ingest_status_log(api), ["response_id"], "logged_at")
    repos = put("ingest_repos", ingest.ingest_repos(api), rejects=ingest.ingest_status_log(api))
    for table, name, rows, keys in (
            ("repos", None, repos, ["git_org", "repo_id"]),
            ("developers", "ingest_developers", ingest.ingest_developers(api), ["git_org", "login"]),
            ("org_links", "ingest_org_links", ingest.ingest_org_links(api), ["tenant", "git_org"]),
            ("jira_users", "ingest_jira_users", ingest.ingest_jira_users(api), ["owner_id", "site_id", "account_id"])):
        store.upsert(table, put(name, rows) if name else rows, keys)
    profiles = log("profiles", directory.normalize_profiles(raw.sign_ins), ["sign_in_id"], "signed_in_at")
    links = log("link_requests", raw.identity_links, ["link_id"], "requested_at")
    users = put("upsert_users", directory.upsert_users(profiles))
    put("link_identities", directory.link_identities(users, links))
    put("assign_tenants", directory.assign_tenants(profiles))
    put("assign_git_orgs", directory.assign_git_orgs(log("org_grants", raw.org_grants, ["grant_id"], "granted_at")))
    changes = log("role_requests", raw.role_changes, ["change_id"], "requested_at")
    decisions = roles.authorize_changes(changes)
    held = put("apply_role_changes", roles.apply_role_changes(changes),
               rejects=decisions.filter(F.col("decision").isin("invalid", "unauthorized")))
    saves = log("chart_saves", raw.org_charts, ["tenant", "saved_by", "saved_at", "chart_json"], "saved_at")
    store.replace("staged_charts", hierarchy.current_org_charts(saves, held))
    charts = store.read("staged_charts")
    # Edges go first: a run that stops here still sees which charts changed when it starts again.
    edges, changed = None, charts
    if store.exists("current_org_charts") and store.exists("replace_org_edges"):
        edges = store.read("replace_org_edges")
        tenants = hierarchy.changed_tenants(store.read("current_org_charts"), charts)
        changed = charts.join(tenants, "tenant", "left_semi")
    nodes, walk = hierarchy.org_nodes(changed)
    new_edges = hierarchy.org_edges(nodes, walk)
    put("replace_org_edges", new_edges if edges is None else hierarchy.replace_edges(edges, new_edges, tenants),
        rejects=hierarchy.unreachable_nodes(nodes))
    put("current_org_charts", charts, rejects=hierarchy.chart_saves(saves, held).filter(~F.col("authorized")))
    log("kudos", social.add_kudos(raw.kudos), ["kudos_id"], "sent_at")
    store.replace("watchers", social.add_watchers(log("watcher_settings", raw.watchers, [
        "tenant", "git_org", "watcher", "target", "set_at"], "set_at")))
    store.replace("repo_collections", social.repo_collections(log("collection_changes", raw.repo_collections, [
        "owner", "git_org", "collection", "repo", "added_at"], "added_at")))
    store.replace("subscriptions", social.subscription_state(log(
        "subscription_changes", raw.subscription_changes, ["subscription_id", "change_seq"], "changed_at")))
    put("upsert_status_reports", reports.upsert_status_reports(
        log("report_saves", raw.report_changes, ["report_id", "change_seq"], "changed_at")))
    put("hygiene_scorecard", hygiene.hygiene_scorecard(api, repos))
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_all(loads.warehouse_of(spark, tables_dir, "tables"), RawTables(spark, tables_dir))
