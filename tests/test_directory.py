"""Sign-in profiles, users, links, memberships, subscriptions and collections on invented rows."""

import json
from datetime import datetime

from conftest import rows

from forgepulse.plans import directory, social

SIGN_INS = "sign_in_id bigint, provider string, signed_in_at timestamp, profile string"


def _sign_ins(spark, data):
    return spark.createDataFrame([(i + 1, p, datetime(2026, 3, 1 + i), b) for i, (p, b) in enumerate(data)], SIGN_INS)


# Invented profiles, including an empty e-mail list, padded upper-case e-mail and a former company domain.
PROFILES = [
    ("github", json.dumps({"id": "1", "username": "dev1", "displayName": "Dev One", "profileUrl": "https://p/1",
                           "emails": [{"value": " Dev1@Corp.Example "}], "photos": [{"value": "ph1"}]})),
    ("github", json.dumps({"id": "1", "username": "dev1", "displayName": None,
                           "emails": [{"value": "dev1@corp.example"}], "photos": []})),
    ("github", json.dumps({"id": "2", "username": "nomail", "emails": [], "photos": []})),
    ("oidc", json.dumps({"id": "x", "displayName": "Old Name", "_json": {"username": "Ann@Quarry-Old.Example"}})),
    ("atlassian", json.dumps({"id": "acc-9 ", "displayName": "Jira Ann", "email": "ann@corp.example", "photo": None,
                              "accessibleResources": [{"id": "s1", "url": "https://a", "name": "a"},
                                                      {"id": "s2", "url": "https://b", "name": "b"}]})),
    ("github", "{broken"),
]


def test_profiles_and_users(spark):
    prof = rows(directory.normalize_profiles(_sign_ins(spark, PROFILES)), ["sign_in_id"])
    assert prof[0]["email"] == "dev1@corp.example" and prof[0]["photo"] == "ph1"
    assert prof[2]["email"] == "" and prof[2]["photo"] == ""
    assert prof[3]["email"] == "ann@quarry-old.example" and prof[3]["photo"] == ""
    assert prof[4]["id"] == "acc-9" and prof[4]["user_name"] == "Jira Ann"
    assert prof[5]["email"] is None and prof[5]["id"] is None
    profiles = directory.normalize_profiles(_sign_ins(spark, PROFILES))
    users = {r["email"]: r for r in rows(directory.upsert_users(profiles))}
    # The newer sign-in had no display name or photo, so the earlier values survive.
    assert users["dev1@corp.example"]["display_name"] == "Dev One"
    assert users["dev1@corp.example"]["photo"] == "ph1"
    assert users["dev1@corp.example"]["last_updated"] == datetime(2026, 3, 2)
    assert set(users) == {"dev1@corp.example", "ann@quarry-old.example"}
    tenants = rows(directory.assign_tenants(directory.normalize_profiles(_sign_ins(spark, PROFILES))))
    assert tenants == [{"email": "ann@quarry-old.example", "org": "quarrylabs.example",
                        "display_name": "quarrylabs.example", "org_type": "org"}]
    sites = rows(directory.jira_sites(_sign_ins(spark, PROFILES)), ["pos"])
    assert [(s["account_id"], s["pos"], s["site_id"], s["is_default"]) for s in sites] == [
        ("acc-9", 0, "s1", True), ("acc-9", 1, "s2", False)]


def test_links_never_create_users(spark):
    users = directory.upsert_users(directory.normalize_profiles(_sign_ins(spark, PROFILES[:1])))
    links = spark.createDataFrame([
        (1, " DEV1@corp.example", "t", " DevOne ", " acc ", None, datetime(2026, 4, 1)),
        (2, "dev1@corp.example", "t", "", None, "Dev <d@x>", datetime(2026, 4, 2)),
        (3, "ghost@corp.example", "t", "ghost", None, None, datetime(2026, 4, 3)),
    ], "link_id bigint, email string, tenant string, git_user_name string, jira_user_name string, "
       "boards_user_name string, requested_at timestamp")
    out = rows(directory.link_identities(users, links))
    assert len(out) == 1
    assert (out[0]["git_user_name"], out[0]["jira_user_name"], out[0]["boards_user_name"]) == (
        "devone", "acc", "Dev <d@x>")


def test_git_org_grants(spark):
    grants = spark.createDataFrame([
        (1, "A@x", json.dumps([{"url": "https://code.example/Acme-Org/", "name": "Acme"}, "Other", None, "  "]),
         datetime(2026, 3, 1)),
        (2, "a@x", json.dumps([{"name": "acme-org"}]), datetime(2026, 3, 2)),
        (3, "b@x", "[not json", datetime(2026, 3, 1)),
        (4, "b@x", "{}", datetime(2026, 3, 1)),
    ], "grant_id bigint, email string, orgs_json string, granted_at timestamp")
    out = {(r["email"], r["org"]): r["display_name"] for r in rows(directory.assign_git_orgs(grants))}
    assert out == {("a@x", "acme-org"): "acme-org", ("a@x", "other"): "Other"}


def test_subscription_state_and_collections(spark):
    changes = spark.createDataFrame([
        (1, 1, "created", None, None, None, None, datetime(2026, 3, 1)),
        (1, 2, "details", "team", 5, "{}", None, datetime(2026, 3, 2)),
        (1, 3, "activated", None, None, None, True, datetime(2026, 3, 3)),
        (1, 4, "activated", None, None, None, False, datetime(2026, 3, 4)),
        (2, 1, "created", None, None, None, None, datetime(2026, 3, 5)),
    ], "subscription_id bigint, change_seq bigint, kind string, plan_id string, quantity int, details_json string, "
       "is_activated boolean, changed_at timestamp")
    subs = {r["subscription_id"]: r for r in rows(social.subscription_state(changes))}
    assert (subs[1]["plan_id"], subs[1]["quantity"], subs[1]["is_activated"]) == ("team", 5, False)
    assert subs[1]["created_at"] == datetime(2026, 3, 1) and subs[1]["updated_at"] == datetime(2026, 3, 4)
    assert subs[2]["is_activated"] is False
    coll = spark.createDataFrame([("O@x", "Org", " Core ", "b", datetime(2026, 3, 1)),
                                  ("o@x", "org", "core", "a", datetime(2026, 3, 1)),
                                  ("o@x", "org", "CORE", "b", datetime(2026, 3, 2))],
                                 "owner string, git_org string, collection string, repo string, added_at timestamp")
    out = rows(social.repo_collections(coll))
    assert out == [{"owner": "o@x", "git_org": "org", "collection": "core", "repos": ["a", "b"], "n": 2}]
