"""Routing, shredding and the outcome ledger on small invented webhook bodies."""

import json
from datetime import datetime

from conftest import rows
from pyspark.sql import functions as F

from forgepulse.plans import hooks

T0 = datetime(2026, 3, 1, 12, 0, 0)


def _raw(spark, bodies):
    data = [(i + 1, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, "hook_id bigint, received_at timestamp, message string")


PR = {"action": "opened", "number": 7, "organization": {"login": "  Acme-Org "},
      "pull_request": {"url": "https://api.example/repos/acme/app/pulls/7", "state": "OPEN", "title": "Añadir ✓",
                       "body": "", "created_at": "2026-03-01T09:33:41+0530",
                       "user": {"login": "Dev.One", "avatar_url": "a", "url": "u"},
                       "base": {"repo": {"name": "app", "full_name": "acme/app", "description": None,
                                         "teams_url": "t"}},
                       "_links": {"self": {"href": "h"}}}}


def test_route_first_match_and_types(spark):
    bodies = [
        json.dumps(PR),
        '  {"webhookEvent": "jira:issue_created", "issue": {"id": "5"}}  ',
        '{"webhookEvent": 5}',
        '{"subscriptionId": "s-1", "eventType": "workitem.updated"}',
        '{"subscriptionId": ""}',
        '{"action": "opened", "pull_request": "not an object"}',
        '{"action": 1, "pull_request": {}}',
        '[1, 2]', 'null', '', '{"a": 1', '<html>502</html>', '"text"',
    ]
    out = rows(hooks.route_hooks(_raw(spark, bodies)), ["hook_id"])
    assert [r["route"] for r in out] == [
        "pull_request", "jira", "unknown", "boards", "unknown", "unknown", "unknown",
        "malformed", "malformed", "malformed", "malformed", "malformed", "malformed"]
    assert out[0]["event"] == "opened"
    assert out[1]["event"] == "jira:issue_created"
    assert out[3]["event"] == "workitem.updated"
    assert out[2]["event"] is None


def test_copies_of_a_hook_count_once(spark):
    raw = _raw(spark, [json.dumps(PR)])
    doubled = raw.unionByName(raw)
    assert hooks.route_hooks(doubled).count() == 1
    assert hooks.land_hooks(doubled).count() == 1


def test_shred_pr_fields(spark):
    parsed = hooks.parse_hooks(_raw(spark, [json.dumps(PR)]))
    r = rows(hooks.shred_pr(parsed))[0]
    assert r["git_org"] == "acme-org"
    assert r["login"] == "dev.one"
    assert r["state"] == "open"
    assert r["pr_number"] == 7
    assert r["title"] == "Añadir ✓"
    assert r["created_at"] == datetime(2026, 3, 1, 4, 3, 41)
    assert json.loads(r["links"]) == {"self": {"href": "h"}}
    assert r["repo_description"] is None


def test_pr_number_must_be_an_integer(spark):
    bad = dict(PR, number=7.5)
    parsed = hooks.parse_hooks(_raw(spark, [json.dumps(bad)]))
    assert rows(hooks.shred_pr(parsed))[0]["pr_number"] is None
    ledger = rows(hooks.hook_outcomes(parsed))[0]
    assert ledger["outcome"] == "rejected" and ledger["reason"]


def test_shred_jira(spark):
    body = {"webhookEvent": "jira:issue_updated",
            "issue": {"id": "10056", "key": "CORE-1", "self": "https://site-one.tracker.example/rest/api/2/issue/1",
                      "fields": {"summary": "Überarbeiten", "created": "2026-03-01T02:43:01.815-0300",
                                 "updated": "2026-03-02T00:00:00Z", "customfield_10721": 0.5,
                                 "priority": {"name": "Low"}, "status": {"name": "To Do"},
                                 "issuetype": {"name": "Bug"}, "project": {"name": "Core"},
                                 "assignee": {"accountId": "abc  ", "displayName": "Ann",
                                              "avatarUrls": {"48x48": "a48", "16x16": "a16"}},
                                 "reporter": {"displayName": "Bo", "avatarUrls": {"48x48": "b48"}}}}}
    parsed = hooks.parse_hooks(_raw(spark, [json.dumps(body)]))
    r = rows(hooks.shred_jira(parsed))[0]
    assert r["site"] == "site-one"
    assert r["item_id"] == 10056
    assert r["title"] == r["summary"] == "Überarbeiten"
    assert r["story_points"] == 0.5
    assert r["assignee_id"] == "abc"
    assert r["assignee_avatar_url"] == "a48"
    assert r["reporter_avatar_url"] == "b48"
    assert r["created_at"] == datetime(2026, 3, 1, 5, 43, 1, 815000)


def test_story_points_not_numeric(spark):
    body = {"webhookEvent": "jira:issue_updated",
            "issue": {"id": "1", "self": "https://s.x/1", "fields": {"customfield_10721": "lots"}}}
    parsed = hooks.parse_hooks(_raw(spark, [json.dumps(body)]))
    assert rows(hooks.shred_jira(parsed))[0]["story_points"] is None


def test_shred_boards_created_and_sparse(spark):
    created = {"subscriptionId": "s", "eventType": "workitem.created",
               "resource": {"id": 9, "fields": {"System.TeamProject": "Ops", "System.WorkItemType": "Bug",
                                                "System.State": "New", "System.Title": "Fix",
                                                "System.CreatedDate": "2026-03-01T19:07:12.670Z",
                                                "System.CreatedBy": "R <r@x>",
                                                "Microsoft.VSTS.Common.Priority": 3}},
               "resourceContainers": {"account": {"baseUrl": "https://dev.boards.example/org-boards/"}}}
    deleted = {"subscriptionId": "s", "eventType": "workitem.deleted",
               "resource": {"id": 9, "revisedDate": "2026-03-02T00:00:00Z"},
               "resourceContainers": {"account": {"baseUrl": "https://dev.boards.example/org-boards/"}}}
    parsed = hooks.parse_hooks(_raw(spark, [json.dumps(created), json.dumps(deleted)]))
    out = rows(hooks.shred_boards(parsed), ["hook_id"])
    assert out[0]["site"] == "org-boards" and out[0]["priority"] == "3" and out[0]["assignee"] is None
    assert out[0]["item_key"] == out[0]["project"] == "Ops" and out[0]["is_deleted"] is None
    assert out[0]["updated_at"] is None
    assert out[1]["status"] is None and out[1]["is_deleted"] is True
    assert out[1]["updated_at"] == datetime(2026, 3, 2)


def test_ledger_outcomes(spark):
    bodies = [json.dumps(PR), '{"zen": "hi"}', "{bad", '{"webhookEvent": "jira:issue_created", "issue": {}}']
    out = rows(hooks.hook_outcomes(hooks.parse_hooks(_raw(spark, bodies))), ["hook_id"])
    assert [r["outcome"] for r in out] == ["applied", "skipped", "rejected", "rejected"]
    assert out[0]["reason"] is None and all(r["reason"] for r in out[1:])
    rejects = hooks.rejected_hooks(hooks.parse_hooks(_raw(spark, bodies)))
    assert sorted(r["hook_id"] for r in rejects.collect()) == [3, 4]


def test_sanitize_only_touches_text_fields(spark):
    body = {"webhookEvent": "jira:issue_updated",
            "issue": {"id": "1", "self": "https://s.t.example/x?a=b",
                      "fields": {"summary": "Fix ✓ naïve = 50% {ok} [x] $5 @me #1 a-b",
                                 "updated": "2026-03-01T00:00:00+0530",
                                 "assignee": {"accountId": "id=1", "displayName": "Zoë"}}}}
    parsed = hooks.parse_hooks(_raw(spark, [json.dumps(body)]))
    r = rows(hooks.shred_jira(parsed, sanitize=True))[0]
    assert r["summary"] == "Fix  nave  50 {ok} [x] $5 @me #1 a-b"
    assert r["assignee"] == "Zo" and r["assignee_id"] == "id=1"
    assert r["updated_at"] == datetime(2026, 2, 28, 18, 30)
    assert rows(hooks.shred_jira(parsed))[0]["summary"].startswith("Fix ✓ naïve")


def test_one_parse_serves_every_table(spark):
    # Made-up webhooks of every route, with and without their keys.
    bodies = [{"action": "opened", "number": 7, "organization": {"login": "Org"},
               "pull_request": {"state": "open", "title": "T", "base": {"repo": {"name": "app"}}}},
              {"action": "opened", "pull_request": {}},
              {"webhookEvent": "jira:x", "issue": {"id": "5", "self": "https://s.t.example/x", "fields": {"summary": "S"}}},
              {"subscriptionId": "s", "eventType": "workitem.created", "resource": {"id": 4}}, {"zen": "ping"}]
    raw = _raw(spark, [*map(json.dumps, bodies), "{cut"])
    parsed = hooks.parse_hooks(raw).withColumn("message_sha", F.sha2("message", 256))
    tables = hooks.hook_tables(hooks.shred_hooks(raw))
    for name, expected in {"ledger": hooks.hook_outcomes(parsed), "rejects": hooks.rejected_hooks(parsed),
                           "pr_hooks": hooks.shred_pr(parsed, carry=("message_sha",)),
                           "jira_changes": hooks.shred_jira(parsed), "boards_changes": hooks.shred_boards(parsed)}.items():
        assert tables[name].columns == expected.columns
        assert rows(tables[name], ["hook_id"]) == rows(expected, ["hook_id"]) != []
    queue = spark.range(3).selectExpr("id AS hook_id", "timestamp_seconds(id) AS received_at", "string(id) AS message")
    for df in (hooks.parse_hooks(queue), hooks.shred_hooks(queue)):
        assert df._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
