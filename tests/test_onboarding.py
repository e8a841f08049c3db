"""On-boarding steps and proposed names from rows made up for the tests."""

from forgepulse.plans import onboarding


def frame(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def test_first_missing_step_of_each_tenant(spark):
    users = frame(spark, "email string, git_user_name string, jira_user_name string, boards_user_name string",
                  ("a@full", "ann", None, None), ("b@full", None, None, None), ("c@quiet", None, None, None))
    found = onboarding.tenant_onboarding(
        frame(spark, "tenant string, git_org string", ("full", "one"), ("quiet", "one"), ("half", "one"), ("half", "two")),
        frame(spark, "git_org string, repo string", ("one", "x"), ("one", "y"), ("two", "z")),
        frame(spark, "git_org string", ("one",), ("one",)),
        frame(spark, "git_org string, covered boolean", ("one", True), ("two", False)),
        frame(spark, "email string, org string", ("a@full", "full"), ("b@full", "full"), ("c@quiet", "quiet")),
        users, frame(spark, "tenant string, email string, role string", ("full", "a@full", "Admin"),
                     ("bare", "z@bare", "Admin"), ("full", "b@full", "admin")),
        frame(spark, "tenant string, node_count int", ("full", 0), ("bare", 3)))
    assert {r["tenant"]: tuple(r)[1:] for r in found.collect()} == {
        "full": (1, 1, 1, 2, 1, 1, False, "chart"), "quiet": (1, 1, 1, 1, 0, 0, False, "connect"),
        "half": (2, 1, 1, 0, 0, 0, False, "hydrate"), "bare": (0, 0, 0, 0, 0, 1, True, "link")}


def test_names_are_free_and_have_their_strongest_evidence(spark):
    users = frame(spark, "email string, display_name string, git_user_name string, jira_user_name string",
                  ("ann@t", "Ann Lee", None, "J9"), ("bob@t", " ", None, None), ("cy@u", "Ann Lee", "cy", None))
    found = onboarding.propose_identity_links(
        users,
        frame(spark, "provider string, email string, user_name string", ("github", "ann@t", " AnnL "), ("oidc", "bob@t", "b"),
              ("github", "bob@t", "cy")),
        frame(spark, "git_org string, login string, name string, email string", ("org", "annl", "ann lee", None),
              ("org", "lee2", "Ann Lee ", None), ("far", "lee3", "Ann Lee", None), ("far", "bobby", None, "bob@t")),
        frame(spark, "tenant string, git_org string", ("t", "org")),
        frame(spark, "email string, org string", ("ann@t", "t"), ("bob@t", "t"), ("cy@u", "u"), ("dan@u", "u")),
        frame(spark, "email string, account_id string", ("bob@t", "J9"), ("bob@t", "J1")),
        frame(spark, "owner_id string, account_id string, display_name string", ("dan@u", "J2", "ANN LEE"),
              ("ann@t", "J3", "Ann Lee"), ("ann@t", "J4", " ")))
    assert sorted(map(tuple, found.collect())) == [
        ("ann@t", "git", "annl", "sign_in"), ("ann@t", "git", "lee2", "name"), ("bob@t", "git", "bobby", "email"),
        ("bob@t", "jira", "J1", "sign_in"), ("cy@u", "jira", "J2", "name")]
