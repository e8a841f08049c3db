"""Brute-force checks on the real tables: approximate quantiles stay within their rank band, and the
paged query's pages cover the ordered table exactly once."""

from collections import defaultdict

from pyspark.sql import functions as F

from forgepulse.plans import pulls
from forgepulse.sources.tables import RawTables


def test_quantiles_within_rank_band(spark, sf001):
    oc = pulls.open_close_of(RawTables(spark, sf001))
    durations = defaultdict(list)
    exact = pulls.pr_durations(oc).withColumn("week", F.to_date(F.date_trunc("week", "closed_at")))
    for r in exact.select("git_org", "repo", "week", "duration_s").collect():
        durations[(r["git_org"], r["repo"], r["week"])].append(r["duration_s"])
    result = pulls.pr_cycle_time_quantiles(oc).collect()
    assert len(result) == len(durations) and result
    for r in result:
        values = sorted(durations[(r["git_org"], r["repo"], r["week"])])
        n = len(values)
        assert r["n"] == n
        band = max(1.0, 0.01 * n)
        for q, est in ((0.5, r["p50_s"]), (0.9, r["p90_s"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r, "estimate is not an actual duration")
            assert any(abs(k - q * n) <= band for k in ranks), (r, q, est, values)


def test_pages_cover_the_ordered_table_exactly_once(spark, sf001):
    import json as _json

    events = pulls.pr_events_of(RawTables(spark, sf001))
    total = events.count()
    size = 250
    seen = []
    page = 1
    while True:
        rows_ = pulls.paged_pr_events(events, page, size).orderBy("row_number").collect()
        if not rows_:
            break
        first = (page - 1) * size + 1
        assert [r["row_number"] for r in rows_] == list(range(first, first + len(rows_)))
        seen.extend(_json.loads(r["row_json"]) for r in rows_)
        page += 1
    assert len(seen) == total
    keys = [(r["event_ts"], r["git_org"], r["repo"], r["pr_number"], r["action"]) for r in seen]
    assert len(set(keys)) == total
    ordered = sorted(seen, key=lambda r: (r["git_org"], r["repo"], r["pr_number"], r["action"]))
    ordered.sort(key=lambda r: r["event_ts"], reverse=True)
    assert [(r["event_ts"], r["git_org"], r["repo"], r["pr_number"], r["action"]) for r in ordered] == [
        (r["event_ts"], r["git_org"], r["repo"], r["pr_number"], r["action"]) for r in seen]
