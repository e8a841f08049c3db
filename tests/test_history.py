"""Cycle times from merged sketches, and pages read from ordered ranges."""

import re
import uuid
from datetime import date, datetime, timedelta

import pytest
from conftest import rows
from forgepulse.plans import history
from forgepulse.sources.warehouse import Warehouse

OC = "git_org string, repo string, pr_number bigint, action string, event_ts timestamp, login string, source string"


@pytest.fixture
def store(spark):
    return Warehouse(spark, f"history_{uuid.uuid4().hex[:12]}")


def _near(value, durations, share):
    durations = sorted(durations)
    wanted = share * len(durations)
    return any(abs(i + 1 - wanted) <= max(1, 0.01 * len(durations)) for i, d in enumerate(durations) if d == value)


def test_cycle_times_of_trailing_weeks(spark, store):
    monday, table, closed = datetime(2026, 1, 5), [], []
    for n in range(3000):
        seconds = (n * n * 37) % 90_001
        at = monday + timedelta(weeks=(n % 7) * 2, hours=n % 24)
        repo = f"r{n % 3}"
        table += [("o", repo, n, "opened", at - timedelta(seconds=seconds), "dev", "hook"),
                  ("o", repo, n, "closed", at, "dev", "hook")]
        closed.append(((at.date() - timedelta(days=at.weekday())), repo, seconds))
    # Never closed, and closed by a landed page only: neither has a cycle time.
    table += [("o", "r0", 9001, "opened", monday, "dev", "hook"), ("o", "r0", 9002, "opened", monday, "dev", "hook"),
              ("o", "r0", 9002, "closed", monday, "dev", "backfill")]
    oc = spark.createDataFrame(table, OC)
    out = rows(history.cycle_time_trend(history.weekly_sketches(oc), (1, 4)), ["weeks", "week"])
    assert [r["week"] for r in out if r["weeks"] == 4] == [monday.date() + timedelta(weeks=n) for n in range(13)]
    assert len([r for r in out if r["weeks"] == 1]) == 7
    for r in out:
        held = [s for week, _, s in closed if r["week"] - timedelta(weeks=r["weeks"]) < week <= r["week"]]
        assert r["prs"] == len(held) and _near(r["p50_s"], held, 0.5) and _near(r["p90_s"], held, 0.9)
    history.store_cycle_times(store, oc)
    since, until = date(2026, 1, 19), date(2026, 3, 2)
    for r in rows(history.cycle_times_between(store, since, until, ("git_org", "repo"))):
        held = [s for week, repo, s in closed if since <= week <= until and repo == r["repo"]]
        assert r["prs"] == len(held) and _near(r["p50_s"], held, 0.5) and _near(r["p90_s"], held, 0.9)
    assert history.cycle_time_trend(history.weekly_sketches(oc.limit(0))).count() == 0
