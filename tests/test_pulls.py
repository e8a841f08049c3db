"""Admission, merge, the open/close view and the ranked reports on small invented rows."""

from datetime import datetime, timedelta

from conftest import rows

from forgepulse.plans import pulls

HOOK_COLS = ("hook_id bigint, received_at timestamp, git_org string, repo string, pr_number bigint, action string, "
             "state string, login string, created_at timestamp, title string, body string, url string, "
             "avatar_url string, user_url string, message_sha string")
BACK_COLS = ("response_id bigint, pos int, git_org string, repo string, pr_number bigint, node_id string, "
             "state string, action string, title string, body string, url string, created_at timestamp, "
             "login string, avatar_url string, user_url string, fetched_at timestamp")
USER_COLS = ("email string, user_name string, display_name string, photo string, last_updated timestamp, "
             "git_user_name string, jira_user_name string, boards_user_name string")

D = datetime(2026, 5, 1)


def hook(spark, rows_):
    return spark.createDataFrame(rows_, HOOK_COLS)


def h(i, action, ts, login="dev", number=1, repo="app", state="open", body="b", sha=None, created=None):
    return (i, ts, "org", repo, number, action, state, login, created or D, "t", body, "u", "a", "uu", sha or f"m{i}")


def back(spark, rows_):
    return spark.createDataFrame(rows_, BACK_COLS)


def test_admission_rule(spark):
    hooks_ = hook(spark, [h(1, "opened", D, login="greenkeeper[bot]"), h(2, "opened", D, login="Semantic-Release-Bot"),
                          h(3, "opened", D, login="dependabot[bot]"), h(4, "opened", D, login="  "),
                          h(5, "opened", D, state="merged"), h(6, "opened", D, state="COMMIT")])
    out = rows(pulls.admit_prs(pulls.pr_candidates(hooks_, back(spark, []))), ["id"])
    assert [r["admitted"] for r in out] == [False, False, True, False, False, True]
    merged = rows(pulls.admit_prs(pulls.pr_candidates(hooks_, back(spark, [])), include_merged=True), ["id"])
    assert merged[4]["admitted"] is True


def test_merge_hook_wins_and_redelivery_counts_once(spark):
    t1 = D + timedelta(hours=1)
    hooks_ = hook(spark, [
        h(1, "closed", t1, state="closed", sha="same"),
        h(2, "closed", t1 + timedelta(hours=5), state="closed", sha="same"),
        h(3, "opened", t1, body=None, created=D),
        h(4, "opened", t1 + timedelta(days=1), body="x" * 2500, created=D, sha="other"),
    ])
    backfill = back(spark, [(10, 0, "org", "app", 1, "n", "open", "opened", "t", "bb", "u", D, "dev", "a", "uu",
                             D + timedelta(days=3))])
    out = rows(pulls.merge_pr_events(pulls.pr_candidates(hooks_, backfill)), ["action", "event_ts"])
    assert [(r["action"], r["event_ts"], r["source"]) for r in out] == [
        ("closed", t1, "hook"), ("opened", D, "hook")]
    assert out[1]["body"] == " "
    # The later hook with the long body lost on received_at; clipping still applies to every row.
    long_only = rows(pulls.merge_pr_events(pulls.pr_candidates(hook(spark, [
        h(4, "opened", t1, body="x" * 2500, created=D)]), back(spark, []))))
    assert len(long_only[0]["body"]) == 1998


def test_merge_is_order_and_batch_independent(spark):
    data = [h(i, a, D + timedelta(hours=i), number=i % 3, sha=f"s{i % 4}") for i, a in
            enumerate(["opened", "closed", "opened", "edited", "closed", "opened", "closed"], start=1)]
    one = rows(pulls.merge_pr_events(pulls.pr_candidates(hook(spark, data), back(spark, []))),
               ["pr_number", "action", "event_ts"])
    rev = rows(pulls.merge_pr_events(pulls.pr_candidates(hook(spark, list(reversed(data))), back(spark, []))),
               ["pr_number", "action", "event_ts"])
    assert one == rev


def _users(spark, data):
    return spark.createDataFrame(data, USER_COLS)


def test_open_close_first_open_last_close_and_names(spark):
    events = pulls.merge_pr_events(pulls.pr_candidates(hook(spark, [
        h(1, "opened", D, created=D), h(2, "opened", D, created=D + timedelta(hours=2), login="other"),
        h(3, "closed", D + timedelta(hours=3), state="closed"), h(4, "closed", D + timedelta(hours=9), state="closed"),
    ]), back(spark, [])))
    users = _users(spark, [("b@x", "u", "", "", D + timedelta(days=1), "DEV", None, None),
                           ("a@x", "u", "Dev Person", "", D, "dev", None, None)])
    out = rows(pulls.open_close_prs(events, users), ["action"])
    assert [(r["action"], r["event_ts"]) for r in out] == [("closed", D + timedelta(hours=9)), ("opened", D)]
    # Two users claim the Git name: the newest wins, and its blank display name falls back to the login.
    assert {r["display_name"] for r in out} == {"dev"}
    tie = _users(spark, [("b@x", "u", "Bee", "", D, "dev", None, None), ("a@x", "u", "Ay", "", D, "dev", None, None)])
    assert {r["display_name"] for r in pulls.open_close_prs(events, tie).collect()} == {"Ay"}


def _oc(spark, data):
    return spark.createDataFrame(data, "git_org string, repo string, pr_number bigint, action string, "
                                       "event_ts timestamp, login string, display_name string, source string")


def test_top_developers_window_and_ranking(spark):
    as_of = datetime(2026, 5, 2)
    inside, edge, outside = datetime(2026, 5, 1, 12), datetime(2026, 5, 1), datetime(2026, 5, 2)
    oc = _oc(spark, [
        ("o", "r1", 1, "opened", inside, "bea", "Bea", "hook"), ("o", "r1", 1, "closed", inside, "bea", "Bea", "hook"),
        ("o", "r1", 2, "opened", edge, "ann", "Ann", "hook"), ("o", "r2", 2, "opened", inside, "ann", "Ann", "hook"),
        ("o", "r1", 3, "opened", inside, "cid", "Cid", "hook"), ("o", "r1", 4, "opened", outside, "bea", "Bea", "hook"),
        ("p", "r1", 1, "opened", inside, "ann", "Ann", "hook"),
    ])
    out = rows(pulls.top_developers(oc, as_of), ["git_org", "rank"])
    assert [(r["git_org"], r["login"], r["ctr"], r["rank"]) for r in out] == [
        ("o", "ann", 2, 1), ("o", "bea", 1, 2), ("o", "cid", 1, 3), ("p", "ann", 1, 1)]
    assert rows(pulls.top_developers(oc, as_of, git_org=" P "))[0]["git_org"] == "p"


def test_longest_and_stale(spark):
    as_of = datetime(2026, 5, 2)
    oc = _oc(spark, [
        ("o", "r", 1, "opened", datetime(2026, 4, 1), "ann", "Ann", "hook"),
        ("o", "r", 1, "closed", datetime(2026, 5, 1, 6), "ann", "Ann", "hook"),
        ("o", "r", 2, "opened", datetime(2026, 4, 30), "bea", "Bea", "hook"),
        ("o", "r", 2, "closed", datetime(2026, 5, 1, 7), "bea", "Bea", "backfill"),
        ("o", "r", 3, "opened", datetime(2026, 5, 1, 9), "cid", "Cid", "hook"),
        ("o", "r", 3, "closed", datetime(2026, 5, 1, 8), "cid", "Cid", "hook"),
        ("o", "r", 4, "opened", datetime(2026, 4, 1), "dee", "Dee", "hook"),
    ])
    longest = rows(pulls.longest_prs(oc, as_of))
    assert [(r["pr_number"], r["duration_s"], r["rank"]) for r in longest] == [(1, 30 * 86400 + 6 * 3600, 1)]
    stale = rows(pulls.stale_open_prs(oc, as_of))
    assert [(r["pr_number"], r["age_days"]) for r in stale] == [(4, 31)]


def test_daily_activity_labels_and_paging(spark):
    oc = _oc(spark, [("o", "r", 1, "opened", datetime(2026, 5, 1, 3), "ann", "Ann", "hook"),
                     ("o", "r", 1, "closed", datetime(2026, 5, 1, 4), "ann", "Ann", "hook")])
    out = rows(pulls.daily_pr_activity(oc, datetime(2026, 5, 2)), ["state"])
    assert [(r["state"], r["label"], r["ctr"]) for r in out] == [("closed", "May 1 2026", 1), ("open", "May 1 2026", 1)]
    ev = spark.createDataFrame([("o", "r", i, "opened", datetime(2026, 5, 1) + timedelta(minutes=i))
                                for i in range(25)],
                               "git_org string, repo string, pr_number bigint, action string, event_ts timestamp")
    p1 = rows(pulls.paged_pr_events(ev, 1, 0), ["row_number"])
    p3 = rows(pulls.paged_pr_events(ev, 3, 10), ["row_number"])
    assert [r["row_number"] for r in p1] == list(range(1, 11))
    assert [r["row_number"] for r in p3] == list(range(21, 26))
    assert pulls.paged_pr_events(ev, 4, 10).count() == 0
    assert pulls.paged_pr_events(ev, float("nan"), 10).count() == 10
