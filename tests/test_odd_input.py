"""Unusual but possible input: white space, repeated keys, bare URLs, broken YAML, long pages. All values are made up."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from forgepulse.functions.columns import last_path_segment, sanitize_text
from forgepulse.functions.yaml_lists import read_ci_lists
from forgepulse.plans import hooks, pulls

NOW = datetime(2026, 3, 1, 12)
RAW = "hook_id bigint, received_at timestamp, message string"


def test_routes_of_odd_bodies(spark):
    bodies = {'\n\t{"webhookEvent": "jira:x"}\r\n': "jira", '{"a": 1, "a": 2}': "unknown", '{"a": 1} tail': "malformed",
              '{"a": 1} {"b": 2}': "malformed", "[1]": "malformed", '{"a": ': "malformed"}
    raw = spark.createDataFrame([(i, NOW, body) for i, body in enumerate(bodies)], RAW)
    found = {r.hook_id: r.route for r in hooks.route_hooks(raw).collect()}
    assert found == dict(enumerate(bodies.values()))


def test_boards_event_without_a_type_is_an_update(spark):
    body = json.dumps({"subscriptionId": "s", "resource": {"id": 4, "revisedDate": "2026-03-02T00:00:00Z"}})
    row = hooks.shred_boards(hooks.parse_hooks(spark.createDataFrame([(1, NOW, body)], RAW))).first()
    assert row.is_deleted is False and row.updated_at == datetime(2026, 3, 2)


def test_last_path_segment_is_never_the_host(spark):
    urls = {"https://code.example/": None, "https://code.example": None, "https://code.example/Acme/?x=/y": "Acme",
            "https://code.example?x=1": None, "acme": "acme"}
    table = spark.createDataFrame([(u,) for u in urls], "u string")
    assert {r.u: r.s for r in table.select("u", last_path_segment("u").alias("s")).collect()} == urls


def test_text_cleaner_keeps_backslashes(spark):
    assert spark.range(1).select(sanitize_text(F.lit("a\\b[c]{d}-e;é"))).first()[0] == "a\\b[c]{d}-e"


def test_unreadable_yaml_is_invalid():
    assert read_ci_lists("date: 2026-13-45")["valid"] is False
    assert read_ci_lists("[" * 5000)["valid"] is False


def test_no_backfill_row_is_lost_on_a_long_page(spark):
    def page(response_id, count):
        nodes = [{"id": str(i), "url": f"https://x.example/a/b/pull/{response_id * 10000 + i}", "state": "OPEN",
                  "createdAt": "2026-03-01T00:00:00Z", "author": {"login": "dev"}} for i in range(count)]
        body = {"data": {"viewer": {"organization": {"repository": {"pullRequests": {"nodes": nodes}}}}}}
        return response_id, "pull_requests", "a", "b", 200, json.dumps(body), NOW

    pages = spark.createDataFrame([page(1, 1005), page(2, 10)], "response_id bigint, kind string, org string, "
                                  "repo string, status_code int, body string, fetched_at timestamp")
    none = hooks.shred_pr(hooks.parse_hooks(spark.createDataFrame([], RAW)))
    candidates = pulls.pr_candidates(none, pulls.backfill_prs(pages))
    assert pulls.admit_prs(candidates).count() == 1015 == pulls.merge_pr_events(candidates).count()
