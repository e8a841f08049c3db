"""Role changes, report state and read entitlements on invented rows."""

from datetime import datetime

from conftest import rows

from forgepulse.plans import reports, roles

RC = "change_id bigint, tenant string, actor string, email string, role string, op string, requested_at timestamp"


def test_role_changes_are_authorized_against_provisioned_admins(spark):
    t = datetime(2026, 3, 1)
    changes = spark.createDataFrame([
        (1, "T", None, "boss@t", "Admin", "grant", t),
        (2, "t", " Boss@T ", "ann@t", "MSRAdmin", "grant", datetime(2026, 3, 2)),
        (3, "t", "ann@t", "bo@t", "Admin", "grant", datetime(2026, 3, 3)),
        (4, "t", "boss@t", "ann@t", "MSRAdmin", "revoke", datetime(2026, 3, 4)),
        (5, "t", "boss@t", "ann@t", "MSRAdmin", "grant", datetime(2026, 3, 5)),
        (6, "t", "boss@t", " ", "Admin", "grant", t),
        (7, "t", "boss@t", "cy@t", "admin", "grant", t),
        (8, "t", "boss@t", "dee@t", "Admin", "revoke", t),
    ], RC)
    decisions = {r["change_id"]: r["decision"] for r in rows(roles.authorize_changes(changes))}
    assert decisions == {1: "provisioned", 2: "accepted", 3: "unauthorized", 4: "accepted", 5: "accepted",
                         6: "invalid", 7: "accepted", 8: "accepted"}
    held = {(r["email"], r["role"]): r["granted_at"] for r in rows(roles.apply_role_changes(changes))}
    assert held == {("boss@t", "Admin"): t, ("ann@t", "MSRAdmin"): datetime(2026, 3, 5), ("cy@t", "admin"): t}


REPORT = ("report_id bigint, change_seq bigint, tenant string, author string, details string, reviewers string, "
          "status int, links string, manager string, manager_comment string, manager_status int, report_year int, "
          "report_month int, report_number int, changed_by string, changed_at timestamp")


def _report(rid, seq, author, reviewers, status=1, manager="m@t", rating=None, at=datetime(2026, 4, 1)):
    return (rid, seq, "T", author, "text ✓", reviewers, status, "[]", manager, None, rating, 2026, 4, 1, "X@T", at)


def test_report_state_and_history(spark):
    data = [_report(1, 1, "A@T", "r1@t, R2@t ,,r1@t;x", at=datetime(2026, 4, 1)),
            _report(1, 2, "a@t", " r3@t ", rating=7, at=datetime(2026, 4, 3)),
            _report(1, 2, "a@t", " r3@t ", rating=7, at=datetime(2026, 4, 3)),
            _report(2, 1, "b@t", None)]
    df = spark.createDataFrame(data, REPORT)
    cur = {r["report_id"]: r for r in rows(reports.upsert_status_reports(df))}
    assert cur[1]["reviewers"] == ["r3@t"] and cur[1]["created_at"] == datetime(2026, 4, 1)
    assert cur[1]["updated_at"] == datetime(2026, 4, 3) and cur[2]["reviewers"] == []
    hist = rows(reports.report_history(df), ["report_id", "change_seq", "reviewer"])
    assert [(r["report_id"], r["change_seq"], r["reviewer"]) for r in hist] == [
        (1, 1, "r1@t"), (1, 1, "r1@t;x"), (1, 1, "r2@t"), (1, 2, "r3@t"), (2, 1, None)]
    audit = rows(reports.report_audit(df), ["report_id", "change_seq"])
    assert [r["is_last"] for r in audit] == [False, True, True]
    labels = {r["report_id"]: r["rating"] for r in rows(reports.user_reports(reports.upsert_status_reports(df)))}
    assert labels == {1: "Exceeded", 2: None}


def test_visibility_reasons(spark):
    df = spark.createDataFrame([_report(1, 1, "emp@t", "rev@t"), _report(2, 1, "boss@t", "")], REPORT)
    cur = reports.upsert_status_reports(df)
    flags = spark.createDataFrame([("t", "adm@t", False, True), ("other", "adm2@o", False, True)],
                                  "tenant string, email string, is_admin boolean, is_msr_admin boolean")
    closure = spark.createDataFrame([("t", "boss@t", "emp@t", 1), ("t", "top@t", "emp@t", 2),
                                     ("other", "x@o", "emp@t", 1)],
                                    "tenant string, ancestor string, descendant string, depth int")
    vis = {(r["viewer"], r["report_id"]): r["reason"] for r in rows(reports.visible_reports(cur, flags, closure))}
    assert vis == {("emp@t", 1): "author", ("boss@t", 1): "manager", ("top@t", 1): "manager",
                   ("adm@t", 1): "admin", ("boss@t", 2): "author", ("adm@t", 2): "admin"}
    queue = {(r["viewer"], r["report_id"]) for r in rows(reports.review_queue(cur, flags, status=99))}
    assert queue == {("rev@t", 1), ("m@t", 1), ("m@t", 2), ("adm@t", 1), ("adm@t", 2)}
    assert {(r["viewer"], r["report_id"]) for r in rows(reports.review_queue(cur, flags, status=3))} == set()


def test_protected_details_round_trip(spark):
    df = spark.createDataFrame([_report(1, 1, "a@t", ""), _report(2, 1, "b@t", "")], REPORT)
    cur = reports.upsert_status_reports(df)
    key = b"k" * 32
    enc = reports.protect_columns(cur, key)
    back = {r["report_id"]: r["details"] for r in rows(reports.reveal_columns(enc, key))}
    assert back == {1: "text ✓", 2: "text ✓"}
    wrong = {r["details"] for r in rows(reports.reveal_columns(enc, b"w" * 32))}
    assert wrong == {None}
    again = {r["report_id"]: r["details_enc"] for r in rows(reports.protect_columns(cur, key))}
    assert again != {r["report_id"]: r["details_enc"] for r in rows(enc)}
