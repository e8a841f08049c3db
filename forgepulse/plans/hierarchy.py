"""Org charts: current chart per tenant, nodes, the nested tree, manager
edges, the reporting closure and per-manager team activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import in_window, norm, norm_or_null
from forgepulse.operators.hierarchy import ancestor_closure, descend_from_root
from forgepulse.operators.merge import pick_row
from forgepulse.plans import directory, pulls, roles
from forgepulse.sources.tables import RawTables

ROOT_KEY = 1
CHART_NODES = "array<struct<key bigint, name string, userid string, parent bigint>>"


def _node_array(chart_json):
    return F.try_variant_get(F.try_parse_json(chart_json), "$.nodeDataArray", CHART_NODES)


def chart_saves(org_charts: DataFrame, held_roles: DataFrame) -> DataFrame:
    """Every save with whether its author was an Admin of the tenant."""
    admins = held_roles.filter(F.col("role") == roles.ADMIN).select(
        "tenant", F.col("email").alias("_by"), F.lit(True).alias("_admin"))
    saves = org_charts.withColumn("tenant", norm("tenant")).withColumn("_by", norm("saved_by"))
    saves = saves.join(admins, ["tenant", "_by"], "left")
    return saves.withColumn("authorized", F.coalesce("_admin", F.lit(False))).drop("_by", "_admin")


def current_org_charts(org_charts: DataFrame, held_roles: DataFrame) -> DataFrame:
    ok = chart_saves(org_charts, held_roles).filter("authorized")
    best = pick_row(ok, ["tenant"], [("saved_at", "desc"), ("chart_json", "desc")],
                    ["tenant", "saved_by", "saved_at", "chart_json"])
    return best.withColumn("node_count", F.size(_node_array("chart_json")).cast("int")).withColumn(
        "node_count", F.when(F.col("node_count") >= 0, F.col("node_count")))


def chart_nodes(charts: DataFrame) -> DataFrame:
    """Elements of each chart; a repeated key keeps its first occurrence."""
    rows = charts.select("tenant", F.posexplode(_node_array("chart_json")).alias("pos", "n"))
    rows = rows.select("tenant", F.col("n.key").alias("key"), F.col("pos").cast("int").alias("pos"),
                       F.col("n.name").alias("name"), norm_or_null(F.col("n.userid")).alias("userid"),
                       F.col("n.parent").alias("parent")).filter(F.col("key").isNotNull())
    return pick_row(rows, ["tenant", "key"], [("pos", "asc")], ["tenant", "key", "pos", "name", "userid", "parent"])


def org_nodes(charts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes with reachability, and the walk of the reachable ones (depth, path, manager)."""
    nodes = chart_nodes(charts)
    walk = descend_from_root(nodes, ROOT_KEY)
    marked = nodes.join(walk.select("tenant", "key", F.lit(True).alias("_r")), ["tenant", "key"], "left")
    marked = marked.select("tenant", "key", "pos", "name", "userid", "parent",
                           F.coalesce("_r", F.lit(False)).alias("reachable"))
    return marked, walk


def org_tree(nodes: DataFrame, walk: DataFrame) -> DataFrame:
    reach = nodes.filter("reachable")
    kids = reach.filter(F.col("key") != ROOT_KEY).groupBy("tenant", "parent").agg(
        F.sort_array(F.collect_list(F.struct("pos", "key"))).alias("_kids"))
    kids = kids.select("tenant", F.col("parent").alias("key"),
                       F.transform("_kids", lambda s: s["key"]).alias("children"))
    out = reach.join(walk.select("tenant", "key", "depth", "path"), ["tenant", "key"]).join(
        kids, ["tenant", "key"], "left")
    return out.select("tenant", "key", F.col("name").alias("label"), F.col("userid").alias("data"),
                      F.col("depth").cast("int").alias("depth"), "path",
                      F.coalesce("children", F.array().cast("array<bigint>")).alias("children"))


def org_edges(nodes: DataFrame, walk: DataFrame) -> DataFrame:
    """Employee-to-manager edges of reachable nodes; a person on several nodes keeps the smallest key."""
    people = nodes.filter(F.col("reachable") & F.col("userid").isNotNull() & (F.col("key") != ROOT_KEY))
    rows = people.join(walk.select("tenant", "key", "manager"), ["tenant", "key"])
    best = pick_row(rows, ["tenant", "userid"], [("key", "asc")], ["tenant", "userid", "manager"])
    return best.select("tenant", F.col("userid").alias("employee"), "manager")


def unreachable_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(~F.col("reachable")).withColumn("reason", F.lit("not reachable from the root"))


def replace_edges(current_edges: DataFrame, new_edges: DataFrame, changed_tenants: DataFrame) -> DataFrame:
    """Drop every edge of a changed tenant, then add its new edges (an emptied chart clears them)."""
    kept = current_edges.join(changed_tenants.select("tenant").distinct(), "tenant", "left_anti")
    return kept.unionByName(new_edges.select("tenant", "employee", "manager"))


def changed_tenants(previous_charts: DataFrame, current_charts: DataFrame) -> DataFrame:
    """Tenants whose current chart differs from the previous version, appeared, or disappeared."""
    prev = previous_charts.select("tenant", F.col("chart_json").alias("_prev"))
    cur = current_charts.select("tenant", F.col("chart_json").alias("_cur"))
    both = prev.join(cur, "tenant", "full_outer")
    return both.filter(~F.col("_prev").eqNullSafe(F.col("_cur"))).select("tenant")


def reports_to(edges: DataFrame) -> DataFrame:
    return ancestor_closure(edges)


def org_subtree(edges: DataFrame, closure: DataFrame, head: str | None = None) -> DataFrame:
    ids = (edges.select("tenant", F.col("employee").alias("id"))
           .unionByName(edges.filter(F.col("manager").isNotNull()).select("tenant", F.col("manager").alias("id")))
           .distinct())
    own = ids.select("tenant", F.col("id").alias("head"), F.col("id").alias("member"), F.lit(0).alias("depth"))
    below = closure.select("tenant", F.col("ancestor").alias("head"), F.col("descendant").alias("member"), "depth")
    out = own.unionByName(below)
    if head is not None and head.strip():
        out = out.filter(F.col("head") == head.strip().lower())
    return out


def manager_team_activity(closure: DataFrame, users: DataFrame, oc: DataFrame, as_of: datetime,
                          days: int = 7) -> DataFrame:
    names = users.filter(F.col("git_user_name").isNotNull()).select(
        F.col("email").alias("descendant"), F.lower("git_user_name").alias("login"))
    team = closure.select("tenant", F.col("ancestor").alias("manager"), "descendant").distinct()
    size = team.groupBy("tenant", "manager").agg(F.count(F.lit(1)).alias("team_size"))
    recent = oc.filter(in_window("event_ts", as_of, days)).select("login", "git_org", "repo", "pr_number")
    active_logins = recent.select("login").distinct()
    with_login = team.join(names, "descendant")
    active = (with_login.join(active_logins, "login", "left_semi")
              .groupBy("tenant", "manager").agg(F.countDistinct("descendant").alias("active")))
    prs = (with_login.join(recent, "login")
           .groupBy("tenant", "manager").agg(F.countDistinct("git_org", "repo", "pr_number").alias("prs")))
    out = size.join(active, ["tenant", "manager"], "left").join(prs, ["tenant", "manager"], "left")
    return out.select("tenant", "manager", "team_size", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                      F.coalesce("prs", F.lit(0)).cast("bigint").alias("prs"))


# ---- building blocks over a tables folder -------------------------------------------

def charts_of(raw: RawTables) -> DataFrame:
    return current_org_charts(raw.org_charts, roles.roles_of(raw))


def nodes_of(raw: RawTables) -> tuple[DataFrame, DataFrame]:
    return org_nodes(charts_of(raw))


def edges_of(raw: RawTables) -> DataFrame:
    nodes, walk = nodes_of(raw)
    return org_edges(nodes, walk)


def current_org_charts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts_of(RawTables(spark, tables_dir))


def org_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes_of(RawTables(spark, tables_dir))[0]


def org_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, walk = nodes_of(RawTables(spark, tables_dir))
    return org_tree(nodes, walk)


def replace_org_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges_of(RawTables(spark, tables_dir))


def reports_to_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_to(edges_of(RawTables(spark, tables_dir)))


def org_subtree_job(spark: SparkSession, tables_dir: str, head: str | None = None) -> DataFrame:
    edges = edges_of(RawTables(spark, tables_dir))
    return org_subtree(edges, reports_to(edges), head)


def manager_team_activity_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    oc = pulls.open_close_of(raw)
    as_of = pulls.report_date(raw, as_of)
    return manager_team_activity(reports_to(edges_of(raw)), directory.users_of(raw), oc, as_of, days)
