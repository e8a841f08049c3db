"""Org charts: reachability, tree shape, manager edges and the closure, on invented charts."""

import json
from datetime import datetime

from conftest import rows

from forgepulse.operators import hierarchy as hierarchy_operator
from forgepulse.plans import hierarchy

CHART_COLS = "tenant string, saved_by string, saved_at timestamp, chart_json string"


def _charts(spark, charts):
    return spark.createDataFrame([(t, "admin@x", datetime(2026, 5, 1), json.dumps({"nodeDataArray": n}))
                                  for t, n in charts], CHART_COLS)


def node(key, parent, userid=None, name=None):
    d = {"key": key, "name": name or f"n{key}", "parent": parent}
    if userid is not None:
        d["userid"] = userid
    return d


def test_reachability_cycles_orphans_duplicates(spark):
    chart = [node(3, 2, "c@x"), node(1, None, None, "root"), node(2, 1, "B@X "), node(2, 9, "dup@x"),
             node(4, 5, "d@x"), node(5, 4, "e@x"), node(6, 42, "f@x"), node(7, 3, None), node(8, 7, "h@x")]
    nodes, walk = hierarchy.org_nodes(_charts(spark, [("t1", chart)]))
    out = {r["key"]: r for r in rows(nodes)}
    assert out[2]["userid"] == "b@x" and out[2]["pos"] == 2
    assert {k for k, r in out.items() if r["reachable"]} == {1, 2, 3, 7, 8}
    tree = {r["key"]: r for r in rows(hierarchy.org_tree(nodes, walk))}
    assert tree[8]["path"] == [1, 2, 3, 7, 8] and tree[8]["depth"] == 4
    assert tree[1]["children"] == [2] and tree[8]["children"] == []
    edges = {r["employee"]: r["manager"] for r in rows(hierarchy.org_edges(nodes, walk))}
    # Node 7 has no user id, so 8 reports to the nearest ancestor that has one.
    assert edges == {"b@x": None, "c@x": "b@x", "h@x": "c@x"}


def test_closure_matches_a_plain_walk(spark):
    chart = [node(1, None, "root@x")] + [node(k, k // 2, f"p{k}@x") for k in range(2, 40)]
    nodes, walk = hierarchy.org_nodes(_charts(spark, [("t", chart), ("u", chart[:5])]))
    edges = hierarchy.org_edges(nodes, walk)
    closure = {(r["tenant"], r["ancestor"], r["descendant"]): r["depth"] for r in rows(hierarchy.reports_to(edges))}
    manager = {r["employee"]: r["manager"] for r in rows(edges) if r["tenant"] == "t"}
    expected = {}
    for emp in manager:
        depth, m = 1, manager[emp]
        while m is not None:
            expected[("t", m, emp)] = depth
            depth, m = depth + 1, manager.get(m)
    assert {k: v for k, v in closure.items() if k[0] == "t"} == expected
    assert all(k[0] == "u" for k in closure if k[2] in {"p2@x", "p3@x", "p4@x"} and k[0] != "t")
    sub = rows(hierarchy.org_subtree(edges, hierarchy.reports_to(edges), head="P2@X"))
    assert {r["member"] for r in sub if r["tenant"] == "t"} >= {"p2@x", "p4@x", "p5@x", "p8@x"}


def test_only_admin_saves_become_current(spark):
    charts = spark.createDataFrame([
        ("t", "Admin@X", datetime(2026, 5, 1), '{"nodeDataArray": []}'),
        ("t", "intruder@x", datetime(2026, 5, 2), '{"nodeDataArray": [{"key": 1}]}'),
        ("u", "boss@u", datetime(2026, 5, 2), '{"nodeDataArray": '),
    ], CHART_COLS)
    held = spark.createDataFrame([("t", "admin@x", "Admin", datetime(2026, 1, 1)),
                                  ("u", "boss@u", "Admin", datetime(2026, 1, 1))],
                                 "tenant string, email string, role string, granted_at timestamp")
    out = {r["tenant"]: r for r in rows(hierarchy.current_org_charts(charts, held))}
    assert out["t"]["saved_by"] == "Admin@X" and out["t"]["node_count"] == 0
    assert out["u"]["node_count"] is None


def test_edges_of_changed_tenants_are_replaced(spark):
    old_charts = _charts(spark, [("t", [node(1, None, "a@x"), node(2, 1, "b@x")]),
                                 ("u", [node(1, None, "r@u"), node(2, 1, "s@u")]),
                                 ("w", [node(1, None, "z@w"), node(2, 1, "y@w")])])
    new_charts = _charts(spark, [("t", [node(1, None, "a@x"), node(2, 1, "b@x")]),
                                 ("u", [node(1, None, "r@u"), node(3, 1, "q@u")]),
                                 ("w", [])])
    old_nodes, old_walk = hierarchy.org_nodes(old_charts)
    old_edges = hierarchy.org_edges(old_nodes, old_walk)
    nodes, walk = hierarchy.org_nodes(new_charts)
    changed = hierarchy.changed_tenants(old_charts, new_charts)
    assert {r["tenant"] for r in changed.collect()} == {"u", "w"}
    fresh = hierarchy.org_edges(nodes, walk)
    replaced = hierarchy.replace_edges(old_edges, fresh.join(changed, "tenant", "left_semi"), changed)
    key = ["tenant", "employee"]
    assert rows(replaced, key) == rows(fresh, key)
    assert {r["tenant"] for r in replaced.collect()} == {"t", "u"}


def test_closure_of_a_long_chain_and_a_loop_takes_few_rounds(spark, monkeypatch):
    rounds = []
    cut = hierarchy_operator._cut
    monkeypatch.setattr(hierarchy_operator, "_cut", lambda df: rounds.append(1) or cut(df))
    chain = [("t", f"p{i}", f"p{i + 1}") for i in range(200)]
    loop = [("u", "a", "b"), ("u", "b", "c"), ("u", "c", "a"), ("u", "a", "a"), ("u", "d", None)]
    edges = spark.createDataFrame(chain + loop, "tenant string, employee string, manager string")
    found = {tuple(r) for r in hierarchy_operator.ancestor_closure(edges).collect()}
    expected = {("t", f"p{j}", f"p{i}", j - i) for i in range(201) for j in range(i + 1, 201)}
    assert found == expected | {("u", "b", "a", 1), ("u", "c", "a", 2), ("u", "c", "b", 1), ("u", "a", "b", 2),
                                ("u", "a", "c", 1), ("u", "b", "c", 2)}
    assert len(rounds) <= 10
