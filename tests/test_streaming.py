"""The hook stream ends in the same tables as the batch jobs, also after a restart."""

import json
import os
import tempfile
from datetime import datetime, timedelta

from conftest import rows
from pyspark.sql.classic.dataframe import DataFrame

from forgepulse.plans import hooks, pulls
from forgepulse.sources.tables import RAW_SCHEMAS


def _bodies():
    out = []
    for i in range(30):
        out.append(json.dumps({"webhookEvent": "jira:issue_updated",
                               "issue": {"id": str(100 + i % 5), "self": "https://site.t.example/x",
                                         "fields": {"status": {"name": f"S{i}"},
                                                    "updated": f"2026-03-{1 + (29 - i) % 28:02d}T00:00:00Z"}}}))
    out.append("{truncated")
    out.append('{"zen": "ping"}')
    return out


def _pr(action, number, created, login="dev"):
    # Invented pull-request webhook body.
    return json.dumps({"action": action, "number": number, "organization": {"login": "Org"},
                       "pull_request": {"state": "open" if action == "opened" else "closed", "created_at": created,
                                        "user": {"login": login}, "base": {"repo": {"name": "app"}}}})


def test_daily_activity_stream_counts_each_event_once(spark):
    from forgepulse.streaming import daily_activity

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    closed = _pr("closed", 1, "2026-03-01T00:00:00Z")
    data = [
        (1, datetime(2026, 3, 1, 1), _pr("opened", 1, "2026-03-01T00:00:00Z")),
        (2, datetime(2026, 3, 1, 2), _pr("opened", 2, "2026-03-01T01:00:00Z")),
        (3, datetime(2026, 3, 1, 5), closed),
        (4, datetime(2026, 3, 1, 9), closed),
        (5, datetime(2026, 3, 2, 3), _pr("opened", 3, "2026-03-02T02:00:00Z", login="greenkeeper[bot]")),
    ]
    spark.createDataFrame(data, "hook_id bigint, received_at timestamp, message string").coalesce(1).write.parquet(
        os.path.join(folder, "raw_hooks.parquet"))
    out = {(r["git_org"], str(r["day"]), r["state"]): r["ctr"]
           for r in daily_activity.stream_daily_activity(spark, folder).collect()}
    assert out == {("org", "2026-03-01", "open"): 2, ("org", "2026-03-01", "closed"): 1}


def test_daily_counts_follow_late_and_repeated_hooks(spark):
    from forgepulse.streaming import daily_activity

    # Invented webhooks: pull request n opens on day n, and is closed, reopened and closed again.
    data = []
    for number in range(1, 7):
        created = datetime(2026, 3, number)
        data.append((created, _pr("opened", number, f"2026-03-{number:02d}T00:00:00Z")))
        for again in range(number % 3):
            body = json.loads(_pr("closed", number, f"2026-03-{number:02d}T00:00:00Z"))
            body["pull_request"]["title"] = f"close {again}"
            received = created + timedelta(days=2 * again, hours=5)
            data.append((received, json.dumps(body)))
            data.append((received + timedelta(days=9), json.dumps(body)))
    data = [(i, *row) for i, row in enumerate(data)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "hook_id bigint, received_at timestamp, message string"
    landing = os.path.join(folder, "raw_hooks.parquet")
    out = None
    # Newest hooks land first, so that each part corrects what the ones before it counted.
    for part in range(3):
        spark.createDataFrame(data[::-1][part::3], schema).coalesce(1).write.parquet(f"{landing}/part={part}")
        out = daily_activity.stream_daily_activity(spark, folder)
        parsed = hooks.parse_hooks(spark.read.parquet(landing).select("hook_id", "received_at", "message"))
        events = pulls.merge_pr_events(pulls.pr_candidates(
            pulls.hook_pr_rows(parsed), pulls.backfill_prs(spark.createDataFrame([], RAW_SCHEMAS["api_responses"]))))
        counts = pulls.daily_pr_activity(pulls.first_opens_last_closes(events), datetime(2026, 4, 1), 60).drop("label")
        key = ["git_org", "day", "state"]
        assert rows(out, key) == rows(counts, key)
    assert rows(daily_activity.stream_daily_activity(spark, folder), key) == rows(counts, key)
