"""Pull requests: backfill pages, admission, the merged ``pr_events`` table,
the open/close base view and every PR analytic built on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.columns import day_label, in_window, norm, parse_ts, pr_body, ts_lit
from forgepulse.operators.merge import pick_row
from forgepulse.operators.paging import page_of
from forgepulse.operators.ranking import rank_within, top_k_per_group
from forgepulse.operators.report_date import resolve_as_of
from forgepulse.plans import directory, hooks
from forgepulse.sources.tables import RawTables

# Login prefixes of automation accounts whose pull requests are not counted.
DEFAULT_BOT_PREFIXES = ("greenkeep", "semantic-release-bot")
COUNTABLE_STATES = ("open", "closed", "commit")

PR_PAGE_NODES = (
    "array<struct<id string, url string, state string, action string, title string, createdAt string, "
    "body string, author struct<login string, avatarUrl string, url string>>>"
)

PR_EVENT_COLUMNS = ["git_org", "repo", "pr_number", "action", "event_ts", "state", "login", "created_at",
                    "title", "body", "url", "avatar_url", "user_url", "source"]
# What the counting reports need; long texts stay out of their shuffles.
PR_COUNT_COLUMNS = ["git_org", "repo", "pr_number", "action", "event_ts", "login", "source"]
_MERGE_INPUTS = ["source", "id", "git_org", "repo", "pr_number", "action", "state", "login", "created_at",
                 "received_at", "fetched_at", "message_sha", "pos", "response_id"]


def backfill_prs(api_responses: DataFrame) -> DataFrame:
    """One row per pull-request node of every landed PR page."""
    pages = api_responses.filter((F.col("kind") == "pull_requests") & (F.col("status_code") == 200))
    nodes = F.try_variant_get(F.try_parse_json("body"), "$.data.viewer.organization.repository.pullRequests.nodes",
                              PR_PAGE_NODES)
    rows = pages.select("response_id", "org", "repo", "fetched_at", F.posexplode(nodes).alias("pos", "n"))
    state = F.lower(F.col("n.state"))
    action = F.lower(F.coalesce(F.col("n.action"), F.col("n.state")))
    number = F.regexp_extract(F.col("n.url"), r"/pull/([0-9]+)", 1)
    return rows.select(
        "response_id", F.col("pos").cast("int").alias("pos"), norm("org").alias("git_org"), "repo",
        F.when(number != "", number.cast("bigint")).alias("pr_number"),
        F.col("n.id").alias("node_id"), state.alias("state"),
        F.when(action == "open", "opened").otherwise(action).alias("action"),
        F.col("n.title").alias("title"), F.col("n.body").alias("body"), F.col("n.url").alias("url"),
        parse_ts(F.col("n.createdAt")).alias("created_at"),
        norm(F.col("n.author.login")).alias("login"),
        F.col("n.author.avatarUrl").alias("avatar_url"), F.col("n.author.url").alias("user_url"),
        "fetched_at")


def admitted(login, state, bot_prefixes: Sequence[str] = DEFAULT_BOT_PREFIXES, include_merged: bool = False):
    """Admission rule: a real author and a countable state."""
    name = F.lower(F.trim(login))
    ok = name.isNotNull() & (name != "")
    for prefix in bot_prefixes:
        ok = ok & ~name.startswith(prefix.lower())
    states = list(COUNTABLE_STATES) + (["merged"] if include_merged else [])
    return F.coalesce(ok & F.lower(state).isin(states), F.lit(False))


def _effective_state(state, include_merged: bool):
    s = F.lower(state)
    return F.when(s == "merged", F.lit("closed")).otherwise(s) if include_merged else s


def pr_candidates(hook_rows: DataFrame, backfill_rows: DataFrame) -> DataFrame:
    """Hook and backfill rows in one shape, with their admission inputs."""
    h = hook_rows.select(
        F.lit("hook").alias("source"), F.col("hook_id").alias("id"), "git_org", "repo", "pr_number", "action",
        "state", "login", "created_at", "title", "body", "url", "avatar_url", "user_url",
        "received_at", F.lit(None).cast("timestamp").alias("fetched_at"),
        (F.col("message_sha") if "message_sha" in hook_rows.columns
         else F.sha2(F.col("hook_id").cast("string"), 256)).alias("message_sha"),
        F.lit(0).alias("pos"), F.lit(None).cast("bigint").alias("response_id"))
    b = backfill_rows.select(
        F.lit("backfill").alias("source"), (F.col("response_id") * 1000 + F.col("pos")).alias("id"),
        "git_org", "repo", "pr_number", "action", "state", "login", "created_at", "title", "body", "url",
        "avatar_url", "user_url", F.lit(None).cast("timestamp").alias("received_at"), "fetched_at",
        F.lit(None).cast("string").alias("message_sha"), "pos", "response_id")
    return h.unionByName(b)


def admit_prs(candidates: DataFrame, bot_prefixes: Sequence[str] = DEFAULT_BOT_PREFIXES,
              include_merged: bool = False) -> DataFrame:
    """Every candidate with its admission; only hook rows may be landed twice, so only they are deduplicated.

    Backfill ids are no keys: a page of over 1000 nodes reaches into the ids of the next response.
    """
    hooks = candidates.filter(F.col("source") == "hook").dropDuplicates(["id"])
    rows = hooks.unionByName(candidates.filter(F.col("source") == "backfill"))
    return rows.select("source", "id", "git_org", "repo", "pr_number", "login", "state",
                       admitted("login", "state", bot_prefixes, include_merged).alias("admitted"))


def merge_pr_events(candidates: DataFrame, bot_prefixes: Sequence[str] = DEFAULT_BOT_PREFIXES,
                    include_merged: bool = False, columns: Sequence[str] = PR_EVENT_COLUMNS,
                    step: str | None = None) -> DataFrame:
    """Admitted hook and backfill rows merged into one row per event key; hook rows win.

    Only ``columns`` of the merged rows are carried through the shuffles. With ``step``, a column that grows with
    the time of receipt, the result holds the rows that each step named, as they were after it.
    """
    carried = [c for c in (*columns, *([step] if step else [])) if c not in (*_MERGE_INPUTS, "event_ts")]
    rows = candidates.select(*_MERGE_INPUTS, *carried).filter(admitted("login", "state", bot_prefixes, include_merged))
    rows = rows.withColumn("state", _effective_state(F.col("state"), include_merged))
    is_hook = F.col("source") == "hook"
    # A redelivered body (same text, new hook id) counts once, at its first receipt.
    hook_rows = rows.filter(is_hook)
    first = pick_row(hook_rows, ["message_sha"], [("received_at", "asc"), ("id", "asc")], hook_rows.columns)
    rows = first.unionByName(rows.filter(~is_hook))
    rows = rows.withColumn(
        "event_ts",
        F.when((F.col("action") == "opened") | (F.col("source") == "backfill"), F.col("created_at"))
        .otherwise(F.col("received_at")))
    key = ["git_org", "repo", "pr_number", "action", "event_ts"]
    rows = rows.dropna(subset=key)
    rows = rows.withColumn("_src", F.when(is_hook, 0).otherwise(1))
    rows = rows.withColumn("_t", F.when(is_hook, F.unix_micros("received_at")).otherwise(-F.unix_micros("fetched_at")))
    rows = rows.withColumn("_i", F.when(is_hook, F.col("id")).otherwise(-F.col("response_id")))
    rows = rows.withColumn("_p", -F.col("pos"))
    if "body" in columns:
        rows = rows.withColumn("body", pr_body("body"))
    return pick_row(rows, key, [("_src", "asc"), ("_t", "asc"), ("_i", "asc"), ("_p", "asc")], columns, step)


def git_name_directory(users: DataFrame) -> DataFrame:
    """One user per lower-cased Git name: newest ``last_updated``, then smallest email."""
    named = users.filter(F.col("git_user_name").isNotNull()).withColumn("login", F.lower("git_user_name"))
    return pick_row(named, ["login"], [("last_updated", "desc"), ("email", "asc")], ["login", "display_name"])


def first_opens_last_closes(pr_events: DataFrame) -> DataFrame:
    """Each PR's first open and last close."""
    oc = pr_events.filter(F.col("action").isin("opened", "closed"))
    oc = oc.withColumn("_t", F.when(F.col("action") == "opened", F.unix_micros("event_ts"))
                       .otherwise(-F.unix_micros("event_ts")))
    oc = oc.withColumn("_src", F.when(F.col("source") == "hook", 0).otherwise(1))
    key = ["git_org", "repo", "pr_number", "action"]
    return pick_row(oc, key, [("_t", "asc"), ("_src", "asc"), ("login", "asc")], key + ["event_ts", "login", "source"])


def with_display_names(opens_closes: DataFrame, users: DataFrame) -> DataFrame:
    names = git_name_directory(users).withColumnRenamed("display_name", "_dn")
    out = opens_closes.join(names, "login", "left")
    display = F.when(F.trim(F.coalesce(F.col("_dn"), F.lit(""))) != "", F.col("_dn")).otherwise(F.col("login"))
    return out.select("git_org", "repo", "pr_number", "action", "event_ts", "login",
                      display.alias("display_name"), "source")


def open_close_prs(pr_events: DataFrame, users: DataFrame) -> DataFrame:
    """Each PR's first open and last close, with the author's display name."""
    return with_display_names(first_opens_last_closes(pr_events), users)


def _window(oc: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return oc.filter(in_window("event_ts", as_of, days))


def _org_filter(df: DataFrame, git_org: str | None) -> DataFrame:
    if git_org is not None and git_org.strip():
        return df.filter(F.col("git_org") == git_org.strip().lower())
    return df


def top_developers(oc: DataFrame, as_of: datetime, days: int = 1, git_org: str | None = None) -> DataFrame:
    """Developers of each org ranked by distinct PRs opened or closed in the window."""
    rows = _org_filter(_window(oc, as_of, days), git_org)
    agg = rows.groupBy("git_org", "login").agg(
        F.max("display_name").alias("display_name"),
        F.countDistinct("repo", "pr_number").alias("ctr"))
    ranked = rank_within(agg, ["git_org"], [F.col("ctr").desc(), F.col("login").asc()])
    return ranked.select("git_org", "login", "display_name", "ctr", "rank")


def top_repositories(oc: DataFrame, as_of: datetime, days: int = 1, git_org: str | None = None) -> DataFrame:
    rows = _org_filter(_window(oc, as_of, days), git_org)
    agg = rows.groupBy("git_org", "repo").agg(F.countDistinct("pr_number").alias("ctr"))
    ranked = rank_within(agg, ["git_org"], [F.col("ctr").desc(), F.col("repo").asc()])
    return ranked.select("git_org", "repo", "ctr", "rank")


def _login_filter(df: DataFrame, login: str | None) -> DataFrame:
    if login is not None and login.strip():
        return df.filter(F.col("login") == login.strip().lower())
    return df


def pr_counts(oc: DataFrame, as_of: datetime, days: int = 1, login: str | None = None) -> DataFrame:
    rows = _login_filter(_window(oc, as_of, days), login)
    return rows.groupBy("git_org", "action").agg(F.count(F.lit(1)).alias("ctr"))


def daily_pr_activity(oc: DataFrame, as_of: datetime, days: int = 1, login: str | None = None) -> DataFrame:
    rows = _login_filter(_window(oc, as_of, days), login)
    rows = rows.select("git_org", F.to_date("event_ts").alias("day"),
                       F.when(F.col("action") == "opened", "open").otherwise("closed").alias("state"))
    agg = rows.groupBy("git_org", "day", "state").agg(F.count(F.lit(1)).alias("ctr"))
    return agg.withColumn("label", day_label("day"))


def repo_participation(oc: DataFrame, as_of: datetime, days: int = 30, git_org: str | None = None,
                       login: str | None = None) -> DataFrame:
    rows = _login_filter(_org_filter(_window(oc, as_of, days), git_org), login)
    return rows.groupBy("git_org", "login", "repo").agg(F.countDistinct("pr_number").alias("ctr"))


def pr_durations(oc: DataFrame) -> DataFrame:
    """Open-to-close time of every PR with a hook close not before its open."""
    is_open = F.col("action") == "opened"
    is_close = (F.col("action") == "closed") & (F.col("source") == "hook")
    both = oc.groupBy("git_org", "repo", "pr_number").agg(
        F.min(F.when(is_open, F.col("event_ts"))).alias("opened_at"), F.min(F.when(is_open, F.col("login"))).alias("login"),
        F.max(F.when(is_close, F.col("event_ts"))).alias("closed_at")).filter(F.col("closed_at") >= F.col("opened_at"))
    micros = F.unix_micros("closed_at") - F.unix_micros("opened_at")
    return both.withColumn("duration_s", F.floor(micros / F.lit(1_000_000)).cast("bigint"))


def longest_prs(oc: DataFrame, as_of: datetime, days: int = 1) -> DataFrame:
    closed_in_window = oc.filter(in_window("event_ts", as_of, days) | (F.col("action") == "opened"))
    d = pr_durations(closed_in_window).filter(in_window("closed_at", as_of, days))
    ranked = rank_within(d, ["git_org"], [F.col("duration_s").desc(), F.col("repo").asc(), F.col("pr_number").asc()])
    return ranked.select("git_org", "repo", "pr_number", "login", "opened_at", "closed_at", "duration_s", "rank")


def stale_open_prs(oc: DataFrame, as_of: datetime, min_age_days: int = 14) -> DataFrame:
    key = ["git_org", "repo", "pr_number"]
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(min_age_days)} DAYS")
    is_open = F.col("action") == "opened"
    is_close = (F.col("action") == "closed") & (F.col("event_ts") < ts_lit(as_of))
    stale = oc.groupBy(*key).agg(
        F.min(F.when(is_open, F.col("event_ts"))).alias("opened_at"), F.min(F.when(is_open, F.col("login"))).alias("login"),
        F.count(F.when(is_close, 1)).alias("closes")).filter((F.col("opened_at") < cutoff) & (F.col("closes") == 0))
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("opened_at")) / F.lit(86_400_000_000)).cast("int")
    return stale.select(*key, "login", "opened_at", age.alias("age_days"))


def pr_cycle_time_quantiles(oc: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 of open-to-close seconds per repository and ISO week of the close."""
    d = pr_durations(oc).withColumn("week", F.to_date(F.date_trunc("week", "closed_at")))
    agg = d.groupBy("git_org", "repo", "week").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_s", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("git_org", "repo", "week", "n", F.col("_q")[0].cast("double").alias("p50_s"),
                      F.col("_q")[1].cast("double").alias("p90_s"))


def approx_active_developers(pr_events: DataFrame) -> DataFrame:
    """Distinct active developers per org and day, over the whole history.

    The count must be exact for small groups, which a HyperLogLog sketch
    cannot promise (two logins may share a register). Counting the distinct
    ``(org, day, login)`` triples instead costs no more: each map task first
    combines its events down to those triples, whose number is bounded by
    people x days rather than by events, and only they are shuffled.
    """
    rows = pr_events.select("git_org", F.to_date("event_ts").alias("day"), "login")
    triples = rows.dropDuplicates(["git_org", "day", "login"])
    return triples.groupBy("git_org", "day").agg(F.count("login").alias("active"))


def _pr_list_order():
    return [F.col("event_ts").desc(), F.col("repo").asc(), F.col("pr_number").asc(), F.col("action").asc()]
PR_LIST_COLUMNS = ["git_org", "repo", "pr_number", "action", "event_ts", "login", "display_name"]


def recent_prs(oc: DataFrame, as_of: datetime, days: int = 1, git_org: str | None = None) -> DataFrame:
    rows = _org_filter(_window(oc, as_of, days), git_org)
    return rows.select(*PR_LIST_COLUMNS).orderBy(*_pr_list_order())


def developer_prs(oc: DataFrame, as_of: datetime, git_org: str, days: int = 1, login: str | None = None,
                  action: str | None = None, page_size: int = 10) -> DataFrame:
    if git_org is None or not git_org.strip():
        raise ValueError("git_org is required")
    rows = _login_filter(_org_filter(_window(oc, as_of, days), git_org), login)
    if action is not None and action.strip():
        rows = rows.filter(F.col("action") == action.strip().lower())
    size = 10 if not page_size else int(page_size)
    return rows.select(*PR_LIST_COLUMNS).orderBy(*_pr_list_order()).limit(size)


def repo_recent_prs(oc: DataFrame, as_of: datetime, days: int = 1, n: int = 10) -> DataFrame:
    rows = _window(oc, as_of, days)
    capped = top_k_per_group(rows, ["git_org", "repo"],
                             [F.col("event_ts").desc(), F.col("pr_number").asc(), F.col("action").asc()], n)
    return capped.select("git_org", "repo", "pr_number", "action", "event_ts", "login", "rank")


def repo_prs(pr_events: DataFrame, git_org: str | None = None, repo: str | None = None) -> DataFrame:
    rows = _org_filter(pr_events, git_org)
    if repo is not None and repo != "":
        rows = rows.filter(F.col("repo") == repo)
    rows = rows.withColumn("_src", F.when(F.col("source") == "hook", 0).otherwise(1)) \
               .withColumn("_t", -F.unix_micros("event_ts"))
    cols = ["git_org", "repo", "pr_number", "action", "state", "event_ts", "login", "title", "url", "source"]
    return pick_row(rows, ["git_org", "repo", "pr_number"], [("_t", "asc"), ("_src", "asc"), ("action", "asc")], cols)


def prs_by_id(prs: DataFrame, requests: DataFrame) -> DataFrame:
    """PRs matching a batch of ``(git_org, pr_number)`` requests; the org compares case-insensitively."""
    req = requests.select(norm("git_org").alias("git_org"), "pr_number").distinct()
    return prs.join(req, ["git_org", "pr_number"], "left_semi").select(
        "git_org", "repo", "pr_number", "action", "event_ts", "login")


def newest_first() -> list[Column]:
    """The total order of ``pr_events`` in pages."""
    return [F.col("event_ts").desc(), F.col("git_org").asc(), F.col("repo").asc(), F.col("pr_number").asc(),
            F.col("action").asc()]


def paged_pr_events(pr_events: DataFrame, page=1, page_size=10) -> DataFrame:
    return page_of(pr_events, newest_first(), page, page_size)


def backfill_worklist(org_links: DataFrame, repos: DataFrame, pr_events: DataFrame, force: bool = False) -> DataFrame:
    orgs = org_links.select(F.lower("git_org").alias("git_org")).distinct()
    repo_keys = repos.select(F.lower("git_org").alias("git_org"), "repo").distinct()
    if not force:
        orgs = orgs.join(repo_keys.select("git_org").distinct(), "git_org", "left_anti")
        repo_keys = repo_keys.join(pr_events.select("git_org", "repo").distinct(), ["git_org", "repo"], "left_anti")
    return (orgs.select(F.lit("org").alias("kind"), "git_org", F.lit(None).cast("string").alias("repo"))
            .unionByName(repo_keys.select(F.lit("repo").alias("kind"), "git_org", "repo")))


# ---- building blocks over a tables folder -------------------------------------------

def hook_pr_rows(parsed: DataFrame) -> DataFrame:
    """Shredded PR hooks carrying a digest of the body, used to collapse redeliveries."""
    return hooks.shred_pr(parsed.withColumn("message_sha", F.sha2("message", 256)), carry=("message_sha",))


def candidates_of(raw: RawTables) -> DataFrame:
    parsed = hooks.parse_hooks(raw.raw_hooks, "pull_request")
    return pr_candidates(hook_pr_rows(parsed), backfill_prs(raw.api_responses))


def pr_events_of(raw: RawTables, columns: Sequence[str] = PR_EVENT_COLUMNS) -> DataFrame:
    return merge_pr_events(candidates_of(raw), columns=columns)


def open_close_of(raw: RawTables) -> DataFrame:
    return open_close_prs(pr_events_of(raw, PR_COUNT_COLUMNS), directory.users_of(raw))


def report_date(raw: RawTables, as_of=None) -> datetime:
    """Default report date of activity reports: the UTC midnight after the newest hook receipt."""
    return resolve_as_of(raw.raw_hooks, "received_at", as_of)


def _oc_and_as_of(spark, tables_dir, as_of):
    raw = RawTables(spark, tables_dir)
    return open_close_of(raw), report_date(raw, as_of)


def backfill_prs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_prs(RawTables(spark, tables_dir).api_responses).drop("fetched_at")


def admit_prs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admit_prs(candidates_of(RawTables(spark, tables_dir)))


def merge_pr_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr_events_of(RawTables(spark, tables_dir))


def open_close_prs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_close_of(RawTables(spark, tables_dir))


def top_developers_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1,
                       git_org: str | None = None) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return top_developers(oc, as_of, days, git_org)


def top_repositories_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1,
                         git_org: str | None = None) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return top_repositories(oc, as_of, days, git_org)


def pr_counts_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1, login=None) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return pr_counts(oc, as_of, days, login)


def daily_pr_activity_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1, login=None) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return daily_pr_activity(oc, as_of, days, login)


def repo_participation_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30,
                           git_org=None, login=None) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return repo_participation(oc, as_of, days, git_org, login)


def longest_prs_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return longest_prs(oc, as_of, days)


def stale_open_prs_job(spark: SparkSession, tables_dir: str, as_of=None, min_age_days: int = 14) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return stale_open_prs(oc, as_of, min_age_days)


def pr_cycle_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr_cycle_time_quantiles(open_close_of(RawTables(spark, tables_dir)))


def approx_active_developers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_active_developers(pr_events_of(RawTables(spark, tables_dir), PR_COUNT_COLUMNS))


def recent_prs_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1, git_org=None) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return recent_prs(oc, as_of, days, git_org)


def repo_recent_prs_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1, n: int = 10) -> DataFrame:
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    return repo_recent_prs(oc, as_of, days, n)


def repo_prs_job(spark: SparkSession, tables_dir: str, git_org=None, repo=None) -> DataFrame:
    return repo_prs(pr_events_of(RawTables(spark, tables_dir)), git_org, repo)


def paged_query_job(spark: SparkSession, tables_dir: str, page=1, page_size=10) -> DataFrame:
    return paged_pr_events(pr_events_of(RawTables(spark, tables_dir)), page, page_size)


def backfill_worklist_job(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    from forgepulse.plans import ingest
    raw = RawTables(spark, tables_dir)
    api = raw.api_responses
    return backfill_worklist(ingest.ingest_org_links(api), ingest.ingest_repos(api),
                             pr_events_of(raw, PR_COUNT_COLUMNS), force)


def developer_activity_summary(users: DataFrame, oc: DataFrame, items: DataFrame, as_of: datetime,
                               days: int = 7) -> DataFrame:
    """Per person: distinct PRs (by Git name) and work items (by Jira or Boards name) changed in the window."""
    people = users.filter((F.coalesce(F.trim("git_user_name"), F.lit("")) != "")
                          | (F.coalesce(F.trim("jira_user_name"), F.lit("")) != ""))
    people = people.select("email", "git_user_name", "jira_user_name", "boards_user_name")
    recent = oc.filter(in_window("event_ts", as_of, days)).select("login", "git_org", "repo", "pr_number")
    prs = (people.join(recent, F.lower(people["git_user_name"]) == recent["login"])
           .groupBy("email").agg(F.countDistinct("git_org", "repo", "pr_number").alias("prs")))
    changed = items.filter(in_window(F.coalesce("updated_at", "created_at"), as_of, days)).select(
        "assignee_id", "source", "site", "item_id")
    names = (people.select("email", F.trim("jira_user_name").alias("assignee_id"))
             .unionByName(people.select("email", F.col("boards_user_name").alias("assignee_id")))
             .filter(F.col("assignee_id").isNotNull()).distinct())
    item_counts = (names.join(changed, "assignee_id")
                   .groupBy("email").agg(F.countDistinct("source", "site", "item_id").alias("items")))
    out = people.join(prs, "email", "left").join(item_counts, "email", "left")
    return out.select("email", "git_user_name", F.coalesce("prs", F.lit(0)).cast("bigint").alias("prs"),
                      F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def developer_activity_summary_job(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    from forgepulse.plans import work_items
    raw = RawTables(spark, tables_dir)
    oc = open_close_of(raw)
    as_of = report_date(raw, as_of)
    return developer_activity_summary(directory.users_of(raw), oc, work_items.items_of(raw), as_of, days)


def developer_prs_job(spark: SparkSession, tables_dir: str, git_org: str | None = None, as_of=None, days: int = 1,
                      login=None, action=None, page_size: int = 10) -> DataFrame:
    """Without an org, the most active org of the window is shown."""
    oc, as_of = _oc_and_as_of(spark, tables_dir, as_of)
    if git_org is None:
        busiest = (_window(oc, as_of, days).groupBy("git_org").count()
                   .orderBy(F.col("count").desc(), F.col("git_org").asc()).first())
        git_org = busiest["git_org"] if busiest else "none"
    return developer_prs(oc, as_of, git_org, days, login, action, page_size)
