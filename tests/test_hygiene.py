"""Hygiene checks from invented file and protection answers."""

import base64
import json
from datetime import datetime

from conftest import rows

from forgepulse.plans import hygiene

API = ("response_id bigint, kind string, owner string, org string, repo string, path string, status_code int, "
       "body string, fetched_at timestamp")
REPOS = ("git_org string, repo_id string, repo string, description string, home_page string, created_on date, "
         "is_archived boolean, is_disabled boolean")


def _file(rid, repo, name, text, status=200, at=datetime(2026, 3, 1)):
    if status == 200:
        raw = base64.b64encode(text.encode()).decode()
        wrapped = "\n".join(raw[i:i + 20] for i in range(0, len(raw), 20))
        body = json.dumps({"name": name, "content": wrapped})
    else:
        body = json.dumps({"message": "Not Found"})
    return (rid, "file", "o@x", "Org", repo, f"repos/Org/{repo}/contents/{name}", status, body, at)


def _prot(rid, repo, status, message=None):
    return (rid, "branch_protection", "o@x", "Org", repo, f"repos/Org/{repo}/branches/master/protection", status,
            json.dumps({"message": message} if message else {"url": "p"}), datetime(2026, 3, 1))


def test_scorecard(spark):
    pkg = json.dumps({"scripts": {"lint": "eslint .", "test": "", "prettier": 3}})
    travis = "install:\n  - npm ci\n  - ng lint\nscript:\n  - npm run test\n  - codecov\n"
    api = spark.createDataFrame([
        _file(1, "a", "CODEOWNERS", "* @team"), _file(2, "a", "package.json", pkg),
        _file(3, "a", ".travis.yml", travis),
        _prot(4, "a", 200),
        _file(5, "b", "package.json", "{not json"), _file(6, "b", ".travis.yml", "script: [unclosed"),
        _prot(7, "b", 404, "Branch not protected"), _file(8, "b", "CODEOWNERS", "", status=404),
        _file(9, "c", ".travis.yml", "script: npm run test\n"), _prot(10, "c", 404, "Branch not found"),
        (11, "file", "o@x", "Org", "c", "repos/Org/c/contents/CODEOWNERS", 500, "oops", datetime(2026, 3, 1)),
    ], API)
    repos = spark.createDataFrame([("org", "1", "a", None, None, None, False, False),
                                   ("org", "2", "b", None, None, None, True, False),
                                   ("org", "3", "c", None, None, None, False, False)], REPOS)
    card = {r["repo"]: r for r in rows(hygiene.hygiene_scorecard(api, repos))}
    a, b, c = card["a"], card["b"], card["c"]
    assert (a["has_code_owners"], a["has_branch_protection"], a["has_package_json"], a["has_scripts"]) == (
        True, True, True, True)
    assert (a["has_script_lint"], a["has_script_test"], a["has_script_prettier"], a["has_script_tslint"]) == (
        True, False, False, False)
    assert (a["has_travis"], a["has_travis_test"], a["has_travis_lint"], a["has_travis_codecov"],
            a["has_travis_coverage"]) == (True, True, True, True, False)
    assert a["score"] == 9
    assert (b["has_code_owners"], b["has_branch_protection"], b["has_package_json"], b["has_scripts"],
            b["has_script_lint"]) == (False, False, True, False, None)
    assert (b["has_travis"], b["has_travis_test"], b["has_travis_codecov"]) == (True, False, False)
    assert (c["has_code_owners"], c["has_branch_protection"], c["has_package_json"]) == (False, None, False)
    assert (c["has_travis_test"], c["has_script_lint"]) == (False, None)
    matrix = rows(hygiene.hygiene_matrix(hygiene.hygiene_scorecard(api, repos)), ["row_order", "col_order"])
    assert len(matrix) == 45
    assert [(m["repo"], m["col_order"], m["cell"]) for m in matrix[:3]] == [("a", 1, "Y"), ("b", 2, "N"), ("c", 3, "N")]
    assert [m["cell"] for m in matrix if m["check_name"] == "hasBranchProtection"] == ["Y", "N", ""]


SCANS = API.replace("kind", "scan_id bigint, kind")


def _scanned(scan, row, at):
    return (row[0], scan, *row[1:-1], at)


def test_trend_keeps_answers_until_a_later_scan_replaces_them(spark):
    first, second, third = datetime(2026, 3, 1), datetime(2026, 3, 9), datetime(2026, 3, 20)
    failed = (6, "file", "o@x", "ORG ", "a", "repos/Org/a/contents/CODEOWNERS", 500, "oops", None)
    scans = [
        _scanned(7, _file(1, "a", "CODEOWNERS", "* @x"), first), _scanned(7, _prot(2, "a", 200), first),
        _scanned(7, _file(3, "b", "CODEOWNERS", "", status=404), first),
        # A lower number but a later time; the owners file cannot be read now, and protection is gone.
        _scanned(5, failed, second), _scanned(5, _prot(8, "a", 404, "Branch not protected"), second),
    ]
    later = [_scanned(9, _file(10, "a", "CODEOWNERS", "", status=404), third), _scanned(9, _prot(11, "a", 401), third),
             _scanned(9, _file(12, "a", "package.json", json.dumps({"scripts": {"test": "x"}})), third)]
    columns = ["git_org", "scan_id", "repo", "scanned_at", "has_code_owners", "has_branch_protection", "score",
               "score_change"]
    before = [
        ("org", 5, "a", second, True, False, 1, -1), ("org", 7, "a", first, True, True, 2, None),
        ("org", 7, "b", first, False, None, 0, None)]
    for rows_, expected in ((scans, before), (scans + later, [*before, ("org", 9, "a", third, False, False, 3, 2)])):
        found = hygiene.repo_hygiene_trend(spark.createDataFrame(rows_, SCANS)).select(*columns).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:3]) == expected
