"""Repository hygiene: fifteen checks per repository from landed file and
branch-protection responses, a score and a display matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.columns import base64_text, norm
from forgepulse.functions.yaml_lists import ci_lists
from forgepulse.operators.json_parse import parse_once
from forgepulse.plans import ingest
from forgepulse.sources.tables import RawTables

QUALITY_SCRIPTS = ["lint", "prettier", "eslint", "tslint", "test", "commitmsg"]
# Whole commands that count as running tests, coverage and lint in a CI config.
TEST_COMMANDS = ["xvfb-run npm test", "npm run test", "ng test"]
COVERAGE_COMMANDS = ["xvfb-run npm run coverage", "npm run coverage"]
LINT_COMMANDS = ["xvfb-run npm lint", "npm run lint", "ng lint"]
CODECOV_COMMANDS = ["codecov"]

# Display names of the checks, in matrix row order, with their scorecard columns.
CHECKS = [
    ("hasCodeOwners", "has_code_owners"), ("hasBranchProtection", "has_branch_protection"),
    ("hasPackageJson", "has_package_json"), ("hasScripts", "has_scripts"),
    ("hasScriptLint", "has_script_lint"), ("hasScriptPrettier", "has_script_prettier"),
    ("hasScriptEslint", "has_script_eslint"), ("hasScriptTslint", "has_script_tslint"),
    ("hasScriptTest", "has_script_test"), ("hasScriptCommitmsg", "has_script_commitmsg"),
    ("hasTravis", "has_travis"), ("hasTravisTest", "has_travis_test"),
    ("hasTravisCoverage", "has_travis_coverage"), ("hasTravisLint", "has_travis_lint"),
    ("hasTravisCodecov", "has_travis_codecov"),
]


def response_checks(responses: DataFrame) -> DataFrame:
    """Adds to every file and branch-protection response what it says, as ``owners``, ``protection``, ``package``, ``ci``.

    Each is a struct that starts with the time and id of the response, so the greatest is the latest
    answer; it is null where the response is about something else or no answer.
    """
    is_file, ok = F.col("kind") == "file", F.col("status_code") == 200

    def about(name: str) -> Column:
        return is_file & F.col("path").endswith("/contents/" + name) & F.col("status_code").isin(200, 404)

    answer = F.try_parse_json("body")
    message = F.try_variant_get(answer, "$.message", "string")
    protected = F.when(ok, F.lit(True)).when(
        (F.col("status_code") == 404) & (message == "Branch not protected"), F.lit(False))
    text = base64_text(F.try_variant_get(answer, "$.content", "string"))
    rows = responses.withColumn("git_org", norm("org")).withColumn("_ci", ci_lists(
        F.when(about(".travis.yml") & ok, F.coalesce(text, F.lit("")))))
    rows = parse_once(rows, F.when(about("package.json") & ok, text), "_doc", objects_only=True)

    scripts = F.try_variant_get("_doc", "$.scripts", "variant")
    has_scripts = F.coalesce(ok & F.try_variant_get("_doc", "$.scripts", "map<string,variant>").isNotNull(), F.lit(False))
    package = [ok.alias("has_package_json"), has_scripts.alias("has_scripts"), *[
        F.when(has_scripts, _script_set(scripts, name)).alias(f"has_script_{name}") for name in QUALITY_SCRIPTS]]
    install, script = F.col("_ci.install"), F.col("_ci.script")
    ci = [ok.alias("has_travis"), *[
        F.when(ok, F.when(F.col("_ci.valid"), _matches(lists, commands)).otherwise(F.lit(False))).alias(name)
        for name, lists, commands in (
            ("has_travis_test", [install, script], TEST_COMMANDS),
            ("has_travis_coverage", [install, script], COVERAGE_COMMANDS),
            ("has_travis_lint", [install, script], LINT_COMMANDS), ("has_travis_codecov", [script], CODECOV_COMMANDS))]]
    topics = {"owners": (about("CODEOWNERS"), [ok.alias("has_code_owners")]),
              "protection": (F.col("kind") == "branch_protection", [protected.alias("has_branch_protection")]),
              "package": (about("package.json"), package), "ci": (about(".travis.yml"), ci)}
    return rows.select(*responses.columns, "git_org", *[
        F.when(topic, F.struct("fetched_at", "response_id", *flags)).alias(name)
        for name, (topic, flags) in topics.items()])


TOPICS = ("owners", "protection", "package", "ci")


def _checks() -> list[Column]:
    """The check columns from the latest answer of each topic; a repository without an answer lacks the file."""
    topic = {"has_code_owners": "owners", "has_branch_protection": "protection"} | {
        column: "ci" if column.startswith("has_travis") else "package" for _, column in CHECKS[2:]}
    present = ("has_code_owners", "has_package_json", "has_scripts", "has_travis")
    return [(F.coalesce(F.col(f"{topic[c]}.{c}"), F.lit(False)) if c in present else F.col(f"{topic[c]}.{c}")).alias(c)
            for _, c in CHECKS]


def _score() -> Column:
    return sum(F.coalesce(F.col(c).cast("int"), F.lit(0)) for _, c in CHECKS).cast("int").alias("score")


def hygiene_scorecard(api: DataFrame, repos: DataFrame) -> DataFrame:
    """All checks of every repository and how many are true, from one pass over the landed responses."""
    latest = response_checks(api.filter(F.col("kind").isin("file", "branch_protection"))).groupBy("git_org", "repo").agg(
        *[F.max(topic).alias(topic) for topic in TOPICS])
    checked = repos.select("git_org", "repo_id", "repo").join(latest, ["git_org", "repo"], "left").select(
        "git_org", "repo_id", "repo", *_checks())
    return checked.select("*", _score())


def _columns_of(api: DataFrame, repos: DataFrame, *names: str, start: str = "") -> DataFrame:
    card = hygiene_scorecard(api, repos)
    return card.select("git_org", "repo_id", *names, *[c for _, c in CHECKS if start and c.startswith(start)])


def hygiene_governance(api: DataFrame, repos: DataFrame) -> DataFrame:
    return _columns_of(api, repos, "repo", "has_code_owners", "has_branch_protection")


def hygiene_package(api: DataFrame, repos: DataFrame) -> DataFrame:
    return _columns_of(api, repos, "has_package_json", start="has_script")


def hygiene_ci(api: DataFrame, repos: DataFrame) -> DataFrame:
    return _columns_of(api, repos, start="has_travis")


def repo_hygiene_trend(hygiene_scans: DataFrame) -> DataFrame:
    """The scorecard of every repository as of each scan that asked for it, and how its score moved.

    Answers of earlier scans hold until a later one replaces them; failed fetches (401 and 5xx) are no answers.
    Later scans never change the rows of earlier ones.
    """
    failed = (F.col("status_code") == 401) | (F.col("status_code") >= 500)
    # A failed response still shows that the scan asked for the repository.
    usable = hygiene_scans.withColumn("kind", F.when(~failed, F.col("kind")))
    asked = response_checks(usable).groupBy("git_org", "scan_id", "repo").agg(
        F.min("fetched_at").alias("asked_at"), *[F.max(topic).alias(topic) for topic in TOPICS])
    scan = Window.partitionBy("git_org", "scan_id")
    order = Window.partitionBy("git_org", "repo").orderBy("scanned_at", "scan_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = asked.withColumn("scanned_at", F.min("asked_at").over(scan)).select(
        "git_org", "scan_id", "repo", "scanned_at", *[F.max(topic).over(so_far).alias(topic) for topic in TOPICS])
    card = known.select("git_org", "scan_id", "repo", "scanned_at", *_checks()).select("*", _score())
    return card.withColumn("score_change", F.col("score") - F.lag("score").over(order))


def _script_set(scripts: Column, name: str) -> Column:
    value = F.try_variant_get(scripts, f"$.{name}", "variant")
    return (F.schema_of_variant(value) == "STRING") & (F.coalesce(F.try_variant_get(value, "$", "string"),
                                                                  F.lit("")) != "")


def _matches(lists: list[Column], commands: list[str]) -> Column:
    wanted = F.array(*[F.lit(c) for c in commands])
    hit = F.lit(False)
    for lst in lists:
        hit = hit | F.coalesce(F.arrays_overlap(lst, wanted), F.lit(False))
    return hit


def hygiene_matrix(scorecard: DataFrame) -> DataFrame:
    """Long-form matrix: one cell per (org, check, repository)."""
    pairs = ", ".join(f"'{name}', {i + 1}, {c}" for i, (name, c) in enumerate(CHECKS))
    long = scorecard.selectExpr("git_org", "repo", f"stack({len(CHECKS)}, {pairs}) as (check_name, row_order, value)")
    repos = scorecard.select("git_org", "repo").distinct()
    from forgepulse.operators.ranking import rank_within
    cols = rank_within(repos, ["git_org"], [F.lower("repo").asc(), F.col("repo").asc()], "col_order")
    cell = F.when(F.col("value"), "Y").when(~F.col("value"), "N").otherwise("")
    return long.join(cols, ["git_org", "repo"]).select(
        "git_org", "check_name", "repo", F.col("row_order").cast("int").alias("row_order"), "col_order",
        cell.alias("cell")).dropDuplicates(["git_org", "check_name", "repo"])


def _inputs(spark, tables_dir):
    api = RawTables(spark, tables_dir).api_responses
    return api, ingest.ingest_repos(api)


def hygiene_governance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene_governance(*_inputs(spark, tables_dir))


def hygiene_package_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene_package(*_inputs(spark, tables_dir))


def hygiene_ci_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene_ci(*_inputs(spark, tables_dir))


def hygiene_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene_scorecard(*_inputs(spark, tables_dir))


def hygiene_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hygiene_matrix(hygiene_scorecard(*_inputs(spark, tables_dir)))


def repo_hygiene_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repo_hygiene_trend(RawTables(spark, tables_dir).hygiene_scans)
