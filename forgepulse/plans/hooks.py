"""Webhook queue: landing, routing, shredding and the outcome ledger.

A body is parsed once into a ``VARIANT``; routing and every shredder read
typed paths from it. Rows landed twice (same ``hook_id``) are identical
copies; they are dropped on the narrow outputs (ledger, shredded rows), so
the queue itself, bodies included, is never shuffled just to remove them.
The current-state merges are indifferent to identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import blank_null, norm, parse_ts, sanitize_text, vget
from forgepulse.operators.json_parse import parse_once
from forgepulse.sources.tables import RawTables

JIRA_STORY_POINTS_FIELD = "customfield_10721"


def distinct_hooks(raw_hooks: DataFrame) -> DataFrame:
    """One row per ``hook_id``; copies with the same id are identical."""
    return raw_hooks.dropDuplicates(["hook_id"])


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _nonempty_string(v: Column, path: str) -> Column:
    return (_vtype(v, path) == "STRING") & (F.coalesce(vget(v, path), F.lit("")) != "")


# A field that every body of a route has.
ROUTE_FIELDS = {"jira": "webhookEvent", "boards": "subscriptionId", "pull_request": "pull_request"}


def parse_hooks(raw_hooks: DataFrame, route: str | None = None) -> DataFrame:
    """Hooks with the parsed body ``v`` (null unless a JSON object), ``route`` and ``event``.

    Callers that want one ``route`` get all its hooks and few others, and only those bodies are parsed.
    """
    if route is not None:
        # An escaped letter may hide the field's name.
        raw_hooks = raw_hooks.filter(F.col("message").contains(ROUTE_FIELDS[route]) | F.col("message").contains("\\u"))
    hooks = parse_once(raw_hooks.select("hook_id", "received_at", "message"), "message",
                       objects_only=True)
    v = F.col("v")
    is_pr = (F.try_variant_get(v, "$.pull_request", "map<string,variant>").isNotNull()
             & (_vtype(v, "$.action") == "STRING"))
    route = (F.when(v.isNull(), "malformed")
             .when(_nonempty_string(v, "$.webhookEvent"), "jira")
             .when(_nonempty_string(v, "$.subscriptionId"), "boards")
             .when(is_pr, "pull_request")
             .otherwise("unknown"))
    hooks = hooks.withColumn("route", route)
    event = (F.when(F.col("route") == "jira", vget(v, "$.webhookEvent"))
             .when(F.col("route") == "boards", vget(v, "$.eventType"))
             .when(F.col("route") == "pull_request", vget(v, "$.action")))
    return hooks.withColumn("event", event)


def route_hooks(raw_hooks: DataFrame) -> DataFrame:
    return parse_hooks(raw_hooks).select("hook_id", "received_at", "route", "event").dropDuplicates(["hook_id"])


def _integer(v: Column, path: str) -> Column:
    as_long = F.try_variant_get(v, path, "bigint")
    as_double = F.try_variant_get(v, path, "double")
    return F.when(as_long.cast("double") == as_double, as_long)


def _pr_fields() -> list[Column]:
    v = F.col("v")
    pr = "$.pull_request"
    return [
        norm(vget(v, "$.organization.login")).alias("git_org"),
        vget(v, f"{pr}.base.repo.name").alias("repo"),
        _integer(v, "$.number").alias("pr_number"),
        F.lower(vget(v, "$.action")).alias("action"),
        F.lower(vget(v, f"{pr}.state")).alias("state"),
        norm(vget(v, f"{pr}.user.login")).alias("login"),
        parse_ts(vget(v, f"{pr}.created_at")).alias("created_at"),
        vget(v, f"{pr}.title").alias("title"),
        vget(v, f"{pr}.body").alias("body"),
        vget(v, f"{pr}.url").alias("url"),
        vget(v, f"{pr}.user.avatar_url").alias("avatar_url"),
        vget(v, f"{pr}.user.url").alias("user_url"),
        vget(v, f"{pr}.base.repo.full_name").alias("repo_full_name"),
        vget(v, f"{pr}.base.repo.description").alias("repo_description"),
        vget(v, f"{pr}.base.repo.teams_url").alias("teams_url"),
        F.to_json(F.try_variant_get(v, f"{pr}._links", "variant")).alias("links"),
    ]


def shred_pr(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pull-request webhooks as typed rows (no admission filter); ``carry`` columns pass through."""
    return parsed.filter(F.col("route") == "pull_request").select("hook_id", "received_at", *carry, *_pr_fields())


def jira_site(self_url: Column) -> Column:
    """Tracker site of an issue URL: host without the scheme, up to its first dot."""
    host = F.substring_index(F.regexp_replace(self_url, r"^https://", ""), ".", 1)
    return F.when(host != "", host)


JIRA_TEXT_FIELDS = ("title", "summary", "priority", "status", "issue_type", "project", "assignee", "reporter")


def _jira_fields(story_points_field: str = JIRA_STORY_POINTS_FIELD) -> list[Column]:
    v = F.col("v")
    f = "$.issue.fields"
    summary = vget(v, f"{f}.summary")
    points_type = _vtype(v, f"{f}.{story_points_field}")
    points = F.when(points_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "STRING")
                    | points_type.startswith("DECIMAL"),
                    F.try_variant_get(v, f"{f}.{story_points_field}", "double"))
    return [
        vget(v, "$.webhookEvent").alias("event"),
        jira_site(vget(v, "$.issue.self")).alias("site"),
        _integer(v, "$.issue.id").alias("item_id"),
        vget(v, "$.issue.key").alias("item_key"),
        summary.alias("title"),
        summary.alias("summary"),
        vget(v, f"{f}.priority.name").alias("priority"),
        vget(v, f"{f}.status.name").alias("status"),
        vget(v, f"{f}.issuetype.name").alias("issue_type"),
        vget(v, f"{f}.project.name").alias("project"),
        points.alias("story_points"),
        vget(v, f"{f}.assignee.displayName").alias("assignee"),
        F.trim(vget(v, f"{f}.assignee.accountId")).alias("assignee_id"),
        vget(v, f'{f}.assignee.avatarUrls["48x48"]').alias("assignee_avatar_url"),
        vget(v, f"{f}.reporter.displayName").alias("reporter"),
        vget(v, f'{f}.reporter.avatarUrls["48x48"]').alias("reporter_avatar_url"),
        parse_ts(vget(v, f"{f}.created")).alias("created_at"),
        parse_ts(vget(v, f"{f}.updated")).alias("updated_at"),
    ]


def shred_jira(parsed: DataFrame, story_points_field: str = JIRA_STORY_POINTS_FIELD,
               sanitize: bool = False) -> DataFrame:
    """Jira issue webhooks as work-item change rows.

    The payload is always parsed first; ``sanitize=True`` additionally strips
    characters outside the legacy kept set from the free-text fields only, so
    URLs, ids and time offsets are never damaged.
    """
    rows = parsed.filter(F.col("route") == "jira").select("hook_id", "received_at", *_jira_fields(story_points_field))
    if sanitize:
        rows = rows.select(*[sanitize_text(c).alias(c) if c in JIRA_TEXT_FIELDS else F.col(c) for c in rows.columns])
    return rows


def boards_site(base_url: Column) -> Column:
    """First path segment of a Boards account URL (the organisation)."""
    seg = F.regexp_extract(base_url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/+([^/?#]+)", 1)
    return F.when(seg != "", seg)


def _boards_fields() -> list[Column]:
    v = F.col("v")
    fields = "$.resource.fields"
    created = F.col("event").eqNullSafe("workitem.created")

    def field(name: str) -> Column:
        return F.when(created, vget(v, f'{fields}["{name}"]'))

    project = field("System.TeamProject")
    title = field("System.Title")
    assigned = field("System.AssignedTo")
    return [
        F.col("event"),
        boards_site(vget(v, "$.resourceContainers.account.baseUrl")).alias("site"),
        _integer(v, "$.resource.id").alias("item_id"),
        project.alias("item_key"),
        title.alias("title"),
        title.alias("summary"),
        field("Microsoft.VSTS.Common.Priority").alias("priority"),
        field("System.State").alias("status"),
        field("System.WorkItemType").alias("issue_type"),
        project.alias("project"),
        assigned.alias("assignee"),
        assigned.alias("assignee_id"),
        field("System.CreatedBy").alias("reporter"),
        F.when(created, parse_ts(vget(v, f'{fields}["System.CreatedDate"]'))).alias("created_at"),
        F.when(~created, parse_ts(vget(v, "$.resource.revisedDate"))).alias("updated_at"),
        F.when(~created, F.col("event").eqNullSafe("workitem.deleted")).alias("is_deleted"),
    ]


def shred_boards(parsed: DataFrame) -> DataFrame:
    """Boards work-item webhooks: full rows for creations, sparse rows otherwise."""
    return parsed.filter(F.col("route") == "boards").select("hook_id", "received_at", *_boards_fields())


def _with_outcome(parsed: DataFrame) -> DataFrame:
    v = F.col("v")
    route = F.col("route")
    pr_key = (norm(vget(v, "$.organization.login")).isNotNull()
              & (norm(vget(v, "$.organization.login")) != "")
              & blank_null(vget(v, "$.pull_request.base.repo.name")).isNotNull()
              & _integer(v, "$.number").isNotNull())
    jira_key = _integer(v, "$.issue.id").isNotNull() & jira_site(vget(v, "$.issue.self")).isNotNull()
    boards_key = (_integer(v, "$.resource.id").isNotNull()
                  & boards_site(vget(v, "$.resourceContainers.account.baseUrl")).isNotNull())
    has_key = (F.when(route == "pull_request", pr_key).when(route == "jira", jira_key)
               .when(route == "boards", boards_key))
    outcome = (F.when(route == "unknown", "skipped")
               .when(route == "malformed", "rejected")
               .when(has_key, "applied")
               .otherwise("rejected"))
    reason = (F.when(route == "unknown", "no known sender")
              .when(route == "malformed", "body is not a JSON object")
              .when(has_key, F.lit(None))
              .when(route == "pull_request", "pull request without org, repository or number")
              .when(route == "jira", "issue without id or site")
              .otherwise("work item without id or account URL"))
    return parsed.withColumn("outcome", outcome).withColumn("reason", reason)


def hook_outcomes(parsed: DataFrame) -> DataFrame:
    """Ledger: every distinct hook with its route, outcome and reason."""
    return (_with_outcome(parsed).select("hook_id", "received_at", "route", "outcome", "reason")
            .dropDuplicates(["hook_id"]))


def rejected_hooks(parsed: DataFrame) -> DataFrame:
    """Hooks that could not be applied, with their body, kept for replay."""
    rejected = _with_outcome(parsed).filter(F.col("outcome") == "rejected")
    return rejected.select("hook_id", "received_at", "route", "message", "reason").dropDuplicates(["hook_id"])


def shred_hooks(raw_hooks: DataFrame) -> DataFrame:
    """Every queued hook with its outcome and, in a column named after its route, its typed fields.

    One pass over the bodies serves all tables that are made from them (see ``hook_tables``).
    Stored, it is far smaller than parsed bodies. Only rejected hooks keep their ``message``.
    """
    parsed = _with_outcome(parse_hooks(raw_hooks))
    fields = {"pull_request": [F.sha2("message", 256).alias("message_sha"), *_pr_fields()],
              "jira": _jira_fields(), "boards": _boards_fields()}
    return parsed.select(
        "hook_id", "received_at", "route", "outcome", "reason",
        F.when(F.col("outcome") == "rejected", F.col("message")).alias("message"),
        *[F.when(F.col("route") == route, F.struct(*columns)).alias(route) for route, columns in fields.items()])


def hook_tables(shredded: DataFrame) -> dict[str, DataFrame]:
    """The ledger, the rejects and the change rows of every route, from the rows of ``shred_hooks``."""
    def changes(route: str) -> DataFrame:
        return shredded.filter(F.col("route") == route).select("hook_id", "received_at", f"{route}.*")

    rejected = shredded.filter(F.col("outcome") == "rejected")
    return {
        "ledger": shredded.select("hook_id", "received_at", "route", "outcome", "reason").dropDuplicates(["hook_id"]),
        "pr_hooks": changes("pull_request"),
        "jira_changes": changes("jira"),
        "boards_changes": changes("boards"),
        "rejects": rejected.select("hook_id", "received_at", "route", "message", "reason").dropDuplicates(["hook_id"]),
    }


def land_hooks(raw_hooks: DataFrame) -> DataFrame:
    """Distinct hooks with their UTC receipt date, bodies unchanged."""
    return distinct_hooks(raw_hooks).select(
        "hook_id", "received_at", F.to_date("received_at").alias("received_date"), "message")


# ---- entry points over a tables folder ---------------------------------------------

def route_hooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_hooks(RawTables(spark, tables_dir).raw_hooks)


def shred_pr_hooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_pr(parse_hooks(RawTables(spark, tables_dir).raw_hooks, "pull_request")).dropDuplicates(["hook_id"])


def shred_jira_hooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_jira(parse_hooks(RawTables(spark, tables_dir).raw_hooks, "jira")).dropDuplicates(["hook_id"])


def shred_boards_hooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shred_boards(parse_hooks(RawTables(spark, tables_dir).raw_hooks, "boards")).dropDuplicates(["hook_id"])


def hook_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hook_outcomes(parse_hooks(RawTables(spark, tables_dir).raw_hooks))


def land_hooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_hooks(RawTables(spark, tables_dir).raw_hooks)
