"""Stored tables are the same after one input, after its parts in any order, and after a repeated run."""

import os
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from forgepulse.plans import hooks, loads, pulls, refresh, work_items
from forgepulse.sources.tables import RAW_SCHEMAS, RawTables
from forgepulse.sources.warehouse import Warehouse


@pytest.fixture()
def new_store(spark):
    return lambda: Warehouse(spark, f"test_{uuid.uuid4().hex}")


def contents(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_refresh_twice_is_identical(spark, data_root, new_store):
    raw, store = RawTables(spark, os.path.join(data_root, "sf0.001")), new_store()
    first = {r["table_name"]: r["row_count"] for r in refresh.refresh_all(store, raw).collect()}
    tables = ("pr_events", "work_items", "replace_org_edges", "upsert_users", "current_org_charts")
    before = {name: contents(store.read(name)) for name in tables}
    assert {r["table_name"]: r["row_count"] for r in refresh.refresh_all(store, raw).collect()} == first
    assert len(first) == 15
    as_of = pulls.report_date(raw)
    served = pulls.top_developers(loads.stored_activity(store, as_of, 7), as_of, 7)
    assert contents(served) == contents(pulls.top_developers(pulls.open_close_of(raw), as_of, 7)) != []
    plan = served._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "message" not in plan and "body" not in plan
    assert {name: contents(store.read(name)) for name in tables} == before


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_two_halves_leave_the_tables_of_the_whole(spark, data_root, new_store, order):
    raw, store = RawTables(spark, os.path.join(data_root, "sf0.001")), new_store()
    for half in order:
        ledger = refresh.ingest_hooks(store, raw.raw_hooks.filter(F.abs(F.hash("hook_id")) % 2 == half),
                                      raw.api_responses.filter(F.col("response_id") % 2 == half))
    assert contents(store.read("pr_events").drop("event_date")) == contents(pulls.pr_events_of(raw))
    assert contents(store.read("work_items")) == contents(work_items.items_of(raw))
    assert contents(ledger) == contents(hooks.hook_outcomes(hooks.parse_hooks(raw.raw_hooks)))


HOOK = ('{"action": "%s", "number": 1, "organization": {"login": "Org"}, "pull_request": {"state": "open", '
        '"created_at": "2026-03-02T10:00:00Z", "title": "%s", "user": {"login": "ann"}, '
        '"base": {"repo": {"name": "app"}}}}')


def test_weekly_loads_count_new_and_changed_rows(spark, new_store):
    # Made-up webhooks: an open, an earlier copy of it that comes a week late, and a close.
    rows = [(1, datetime(2026, 3, 3, 12), HOOK % ("opened", "First")),
            (2, datetime(2026, 3, 10, 12), HOOK % ("opened", "First")),
            (3, datetime(2026, 3, 10, 13), HOOK % ("closed", "First")),
            (4, datetime(2026, 3, 24, 12), "{}")]
    queue = spark.createDataFrame(rows, "hook_id bigint, received_at timestamp, message string")
    page = ('{"data": {"viewer": {"organization": {"repository": {"pullRequests": {"nodes": [{"url": '
            '"https://git.example/org/app/pull/2", "state": "OPEN", "title": "%s", "createdAt": "2026-03-01T00:00:00Z", '
            '"author": {"login": "bob"}}]}}}}}}')
    pages = spark.createDataFrame(
        [(i, "pull_requests", "o", "org", "app", None, 200, page % title, datetime(2026, 3, day))
         for i, title, day in ((1, "Old", 4), (2, "New", 18))],
        "response_id bigint, kind string, owner string, org string, repo string, path string, status_code int, "
        "body string, fetched_at timestamp")
    store = new_store()
    expected = [("2026-03-02", 2, 0, 2), ("2026-03-09", 1, 0, 3), ("2026-03-16", 0, 1, 3), ("2026-03-23", 0, 0, 3)]
    for _ in range(2):
        found = loads.incremental_loads(store, queue, pages).filter("table_name = 'pr_events'").orderBy("week").collect()
        assert [(str(r["week"]), r["inserted"], r["changed"], r["total"]) for r in found] == expected


def test_every_load_leaves_the_tables_of_all_weeks_so_far(spark, data_root, new_store):
    raw, store = RawTables(spark, os.path.join(data_root, "sf0.001")), new_store()
    week = loads.week_of("received_at")
    weeks = sorted(r[0] for r in raw.raw_hooks.select(week).distinct().collect())
    first, last = weeks[len(weeks) // 3], weeks[-2]
    # The first load is cut short in the middle of a week; the second one resumes there.
    loads.incremental_loads(store, raw.raw_hooks.filter((week < F.lit(first)) | (week == F.lit(first)) & F.expr(
        "hook_id % 2 = 0")), raw.api_responses.filter(loads.week_of("fetched_at") <= F.lit(first)))
    found = loads.incremental_loads(store, raw.raw_hooks, raw.api_responses)
    totals = {(r["week"], r["table_name"]): r["total"] for r in found.collect()}
    for until in (first, last, None):
        hooks_so_far = raw.raw_hooks if until is None else raw.raw_hooks.filter(week <= F.lit(until))
        pages = raw.api_responses if until is None else raw.api_responses.filter(
            loads.week_of("fetched_at") <= F.lit(until))
        staged = hooks.hook_tables(hooks.shred_hooks(hooks_so_far))
        events = pulls.merge_pr_events(pulls.pr_candidates(staged["pr_hooks"], pulls.backfill_prs(pages)))
        items = work_items.unified_work_items(work_items.upsert_work_items(staged["jira_changes"]),
                                              work_items.patch_work_items(staged["boards_changes"]))
        for name, keys, expected in (("pr_events", loads.PR_EVENT, events), ("work_items", loads.WORK_ITEM, items)):
            rows = store.read(f"{name}_by_week")
            if until is None:
                assert contents(store.read(name).select(*expected.columns)) == contents(expected)
            else:
                rows = rows.filter(F.col("week") <= F.lit(until))
                newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "week").alias("row")).select("row.*")
                assert contents(newest.select(*expected.columns)) == contents(expected)
                assert totals[until, name] == expected.count()


def test_many_weeks_take_no_more_jobs_than_few(spark, new_store):
    # Made-up webhooks, one a week.
    def jobs(weeks):
        queue = spark.createDataFrame([(i, datetime(2026, 1, 5) + timedelta(weeks=i), HOOK % ("opened", f"Title {i}"))
                                       for i in range(weeks)], RAW_SCHEMAS["raw_hooks"])
        group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group, "weekly loads")
        try:
            loads.incremental_loads(new_store(), queue, spark.createDataFrame([], RAW_SCHEMAS["api_responses"]))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few = jobs(2)
    assert 0 < jobs(6) <= few + 5
