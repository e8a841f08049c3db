"""Webhook delivery, watchers' feeds and time in status on rows made up for the tests."""

import json
from datetime import date, datetime

from forgepulse.plans import delivery, hooks, social, work_items

HOOKS = "hook_id bigint, received_at timestamp, message string"


def pr_hook(number, changed_at, org="Acme"):
    return json.dumps({"action": "opened", "number": number, "organization": {"login": org}, "pull_request": {
        "updated_at": changed_at, "base": {"repo": {"name": "web"}}, "user": {"login": "ann"}}})


def test_latency_counts_equal_bodies_once_and_keeps_negative_delays(spark):
    late = pr_hook(1, "2026-03-01T12:00:00+02:00")
    data = [(1, datetime(2026, 3, 1, 10, 0, 9, 900000), late), (2, datetime(2026, 3, 1, 10, 9), late),
            (3, datetime(2026, 3, 1, 11, 0), pr_hook(2, "2026-03-01T11:00:01Z")),
            (4, datetime(2026, 3, 1, 12, 0, 30), pr_hook(3, "2026-03-01T12:00:00Z")),
            (5, datetime(2026, 3, 1, 12, 0, 30), pr_hook(4, None)),
            (6, datetime(2026, 3, 1, 12, 0, 30), pr_hook(5, "2026-03-01T12:00:00Z", None))]
    found = delivery.hook_delivery_latency(hooks.parse_hooks(spark.createDataFrame(data, HOOKS))).collect()
    assert [tuple(r) for r in found] == [("acme", date(2026, 3, 1), 3, 9, 30, 30)]


def test_gaps_count_only_pull_requests_since_the_first_hook(spark):
    noon = datetime(2026, 3, 1, 12)
    pages = spark.createDataFrame(
        [("acme", "web", 1, "open", datetime(2026, 2, 1), noon, 1, 0), ("acme", "web", 2, "open", noon, noon, 1, 1),
         ("acme", "web", 2, "merged", noon, noon, 2, 0), ("acme", "web", 3, "closed", noon, noon, 2, 1),
         ("quiet", "api", 1, "open", noon, noon, 3, 0), ("acme", None, 4, "open", noon, noon, 3, 1)],
        "git_org string, repo string, pr_number bigint, state string, created_at timestamp, fetched_at timestamp, "
        "response_id bigint, pos int")
    seen = spark.createDataFrame(
        [("acme", "web", 3, "opened", noon), ("acme", "web", 3, "closed", noon), ("acme", "web", 9, None, noon)],
        "git_org string, repo string, pr_number bigint, action string, received_at timestamp")
    found = sorted(tuple(r) for r in delivery.webhook_gaps(pages, seen).collect())
    assert found == [("acme", "web", 3, 2, 1, 1), ("quiet", "api", 1, 0, 0, 0)]


def test_feed_shows_watched_people_of_the_same_org(spark):
    pairs = social.add_watchers(spark.createDataFrame(
        [("T", "acme", "Bo ", "ann", datetime(2026, 1, 1)), ("t", "ACME", "bo", "Ann", datetime(2026, 1, 2)),
         ("t", "other", "cy", "ann", datetime(2026, 1, 1))],
        "tenant string, git_org string, watcher string, target string, set_at timestamp"))
    oc = spark.createDataFrame(
        [("acme", "ann", "web", 1, "opened", "Ann", datetime(2026, 3, 1)),
         ("acme", "ann", "web", 2, "opened", "Ann", datetime(2026, 3, 2))],
        "git_org string, login string, repo string, pr_number bigint, action string, display_name string, "
        "event_ts timestamp")
    found = social.watcher_feed(pairs, oc, datetime(2026, 3, 2), 1).collect()
    assert [tuple(r)[:7] for r in found] == [("t", "bo", "acme", "web", 1, "opened", "ann")]


def test_time_in_status_stops_at_deletions_and_counts_returns(spark):
    def at(hour, second=0):
        return datetime(2026, 3, 1, hour, 0, second)

    changed = "jira:issue_updated"
    data = [(1, at(0), "To Do", changed), (2, at(1), "Doing", changed), (3, at(2), "To Do", "jira:issue_deleted"),
            (4, at(5), "Doing", changed), (5, at(6), "Doing", changed), (6, at(7), "To Do", changed),
            (7, at(7), "Done", changed), (7, at(7), "Done", changed), (8, at(9), "To Do", changed)]
    rows = spark.createDataFrame([("s", 1, *d) for d in data],
                                 "site string, item_id bigint, hook_id bigint, updated_at timestamp, status string, "
                                 "event string")
    found = sorted(tuple(r)[2:] for r in work_items.issue_time_in_status(rows, at(8, 30)).collect())
    assert found == [("Doing", 3 * 3600, 2), ("Done", 3630, 1), ("To Do", 3600, 1)]
