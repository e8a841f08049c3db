"""Physical-plan properties of the jobs: no all-pairs joins, Python only where YAML is read,
filters and column pruning reaching the Parquet scans, per-group limits applied before the shuffle."""

import pytest

from forgepulse.plans import directory, hooks, hygiene, ingest, pulls, reports, roles, social, work_items


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    pulls.top_developers_job, pulls.merge_pr_events_job, pulls.longest_prs_job, pulls.repo_recent_prs_job,
    pulls.stale_open_prs_job, pulls.developer_activity_summary_job, hooks.route_hooks_job,
    work_items.unified_work_items_job, work_items.top_assignees_job, work_items.work_item_status_daily_job,
    directory.user_org_list_job, roles.role_flags_job, reports.review_queue_job, social.kudos_leaderboard_job,
    ingest.ingest_repos_job, hygiene.hygiene_scorecard_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_nested_loop(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [j for j in JOBS if j is not hygiene.hygiene_scorecard_job], ids=lambda j: j.__name__)
def test_no_python_outside_ci_reader(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_python_only_reads_ci_files(spark, sf001):
    plan = plan_of(hygiene.hygiene_ci_job(spark, sf001))
    assert "ArrowEvalPython" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = ingest.ingest_repos_job(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(kind,repositories)" in text and "EqualTo(status_code,200)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("owner" not in line.split("ReadSchema")[-1] for line in scan if "ReadSchema" in line)


def test_per_repository_cap_is_applied_before_the_shuffle(spark, sf001):
    plan = plan_of(pulls.repo_recent_prs_job(spark, sf001))
    assert "WindowGroupLimit" in plan
