"""Windows, bus factors, waiting reviews and evidence from rows made up for the tests."""

import json
from datetime import date, datetime

import pytest

from forgepulse.plans import activity, hooks

OPEN_CLOSE = "git_org string, repo string, pr_number bigint, action string, event_ts timestamp, login string"


def at(month, day, hour=12):
    return datetime(2026, month, day, hour)


def test_windows_count_each_name_once_and_reach_the_last_day(spark):
    oc = spark.createDataFrame([
        ("org", "app", 1, "opened", at(3, 1), "ann"), ("org", "app", 1, "closed", at(3, 3), "ann"),
        ("org", "App", 1, "opened", at(3, 3), "bob"), ("other", "x", 9, "opened", at(3, 12), "cy")], OPEN_CLOSE)
    found = {(r["git_org"], r["day"].day, r["days"]): (r["developers"], r["repos"], r["prs"])
             for r in activity.activity_windows(oc).collect()}
    one, two = (1, 1, 1), (2, 2, 2)
    expected = {("org", 1, 1): one, ("org", 3, 1): two, ("other", 12, 1): one, ("other", 12, 7): one,
                ("other", 12, 30): one}
    expected |= {("org", day, 7): one if day < 3 else two for day in range(1, 10)}
    expected |= {("org", day, 30): one if day < 3 else two for day in range(1, 13)}
    assert found == expected
    assert activity.activity_windows(oc.limit(0)).count() == 0


def test_bus_factor_counts_the_opener_and_breaks_ties_by_login(spark):
    rows = [("org", "app", n, "opened", at(3, 1), login) for n, login in enumerate(["bob", "ann", "cy", "ann", "bob"])]
    rows += [("org", "app", 0, "closed", at(3, 2), "zed"), ("org", "solo", 7, "closed", at(3, 2), "zed")]
    found = {r["repo"]: tuple(r)[2:] for r in activity.repo_bus_factor(spark.createDataFrame(rows, OPEN_CLOSE)).collect()}
    assert found == {"app": (5, 3, 2, "ann", 0.4), "solo": (1, 1, 1, "zed", 1.0)}


def hook(hook_id, updated, reviewers, state="open", number=1):
    body = {"action": "review_requested", "number": number, "organization": {"login": "Org"},
            "pull_request": {"state": state, "updated_at": updated, "user": None, "base": {"repo": {"name": "app"}},
                             "requested_reviewers": reviewers and [{"login": r} for r in reviewers]}}
    return hook_id, at(4, 1), json.dumps(body)


def test_reviews_wait_since_the_last_unbroken_request(spark):
    queue = [
        hook(5, "2026-03-04T02:00:00+0200", ["Ann ", "bob", "", None]), hook(1, "2026-03-01T00:00:00Z", ["ann", "bob"]),
        hook(2, "2026-03-02T00:00:00Z", ["bob"]), hook(3, "2026-03-03T00:00:00Z", ["cy"]),
        hook(4, "2026-03-03T00:00:00Z", ["ann", "bob"]),  # the later of two hooks of one moment counts
        hook(6, "2026-03-01T00:00:00Z", ["ann"], number=2), hook(7, "2026-03-02T00:00:00Z", ["ann"], "closed", number=2),
        hook(8, "2026-03-01T00:00:00Z", ["ann"], number=3), hook(9, "2026-03-02T00:00:00Z", None, number=3),
        hook(10, "2026-03-20T00:00:00Z", ["dee"]), hook(11, "no time", ["dee"])]
    rows = spark.createDataFrame(queue + queue[:3], "hook_id bigint, received_at timestamp, message string")
    found = activity.pending_pr_reviews(hooks.parse_hooks(rows), at(3, 10, 0)).collect()
    assert sorted((r["reviewer"], r["pr_number"], r["login"], r["waiting_since"], r["wait_s"]) for r in found) == [
        ("ann", 1, None, at(3, 3, 0), 7 * 86400), ("bob", 1, None, at(3, 1, 0), 9 * 86400)]


@pytest.mark.parametrize(("author", "month", "expected"), [
    ("ann@x", 3, (1, 1, 2)), ("ann@x", 4, (0, 0, 1)), ("ann@x", 13, (0, 0, 0)), ("bob@x", 3, (0, 0, 0)),
    ("nobody@x", 3, (0, 0, 0))])
def test_evidence_of_one_month(spark, author, month, expected):
    status = spark.createDataFrame([(1, "t", author, 2026, month, None)], (
        "report_id bigint, tenant string, author string, report_year int, report_month int, manager_status int"))
    users = spark.createDataFrame([("ann@x", "ann", "J1", "Ann <ann@x>"), ("bob@x", None, None, None)], (
        "email string, git_user_name string, jira_user_name string, boards_user_name string"))
    oc = spark.createDataFrame([
        ("org", "app", 1, "opened", at(3, 1), "ann"), ("org", "app", 1, "closed", at(3, 31, 23), "ann"),
        ("org", "app", 2, "opened", at(2, 28), "ann"), ("org", "app", 3, "opened", at(3, 5), "cy")], OPEN_CLOSE)
    items = spark.createDataFrame([("jira", "s", 1, "J1"), ("boards", "b", 1, "Ann <ann@x>"), ("jira", "s", 2, None)],
                                  "source string, site string, item_id bigint, assignee_id string")
    changes = "site string, item_id bigint, created_at timestamp, updated_at timestamp"
    jira = spark.createDataFrame([("s", 1, at(2, 1), at(3, 2)), ("s", 1, at(2, 1), at(3, 9)), ("s", 1, at(2, 1), at(4, 9)),
                                  ("s", 2, at(3, 1), None)], changes)
    boards = spark.createDataFrame([("b", 1, at(3, 1), None)], changes)
    row = activity.report_evidence(status, users, oc, items, jira, boards).first()
    assert (row["prs_opened"], row["prs_closed"], row["items"]) == expected
    assert row["report_id"] == 1 and date(2026, 1, 1).year == row["report_year"]
