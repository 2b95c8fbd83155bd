"""Forest walks, rejects and synchronisation checked against a plain Python walk."""

import datetime
import re

from pyspark.sql import functions as F

from millrace import tables
from millrace.operators import hierarchy as H
from millrace.plans import assets

# Made-up forest: a deep chain, a moved node, an orphan chain, a two-node cycle with a tail, a self-loop.
EDGES = [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("x", "missing"), ("y", "x"), ("z", "y"),
         ("p", "q"), ("q", "p"), ("t", "p"), ("u", "t"), ("s", "s"), ("r2", None), ("m", "r2")]
EDGES += [(f"d{i}", "r" if i == 0 else f"d{i - 1}") for i in range(40)]


def brute_walk(edges):
    parent = dict(edges)
    out = {}
    for node in parent:
        seen, cur, steps = {node}, node, 0
        while True:
            p = parent[cur]
            if p is None:
                out[node] = (cur, steps, "ok")
                break
            if p not in parent:
                out[node] = (cur, steps, "orphan")
                break
            if p in seen:
                out[node] = (None, None, "cycle")
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


def nodes(spark, edges):
    return spark.createDataFrame(edges, "node string, parent string")


def test_walk_matches_brute_force(spark):
    got = {r["node"]: (r["top"], r["depth"], r["status"]) for r in H.walk(nodes(spark, EDGES)).collect()}
    assert got == brute_walk(EDGES)


def test_walk_carries_ancestors_top_down(spark):
    rows = {r["node"]: r for r in H.walk(nodes(spark, EDGES)).collect()}
    assert rows["c"]["ancestors"] == ["r", "a", "b"]
    assert rows["d39"]["ancestors"] == ["r"] + [f"d{i}" for i in range(39)]
    assert rows["z"]["missing"] == "missing"
    assert rows["z"]["ancestors"] == ["x", "y"]


def test_rejects_reasons(spark):
    n = nodes(spark, EDGES)
    got = {r["external_id"]: (r["reason"], r["bad_ancestor"]) for r in H.rejects(n, H.walk(n)).collect()}
    assert got == {
        "x": ("unknown_parent", "missing"),
        "y": ("below_rejected", "x"),
        "z": ("below_rejected", "x"),
        "p": ("cycle", "p"),
        "q": ("cycle", "p"),
        "t": ("below_rejected", "p"),
        "u": ("below_rejected", "p"),
        "s": ("cycle", "s"),
    }


def test_planned_sizes_do_not_grow_with_rounds(spark, capsys):
    # Made-up forests: a cycle with a chain below it, short and long; the long one takes more rounds.
    def largest_size(n):
        ring = nodes(spark, [(f"c{i:03}", f"c{(i + 1) % n:03}") for i in range(n)] + [("t0", "c000")] + [(f"t{i}", f"t{i - 1}") for i in range(1, n)])
        found = H.rejects(ring, H.walk(ring, paths=False))
        assert {(r["reason"], r["bad_ancestor"]) for r in found.collect()} == {("cycle", "c000"), ("below_rejected", "c000")}
        capsys.readouterr()
        found.explain(mode="cost")
        return max(int(e) for e in re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out))

    assert largest_size(60) == largest_size(3)


ASSET_SCHEMA = (
    "id bigint, external_id string, parent_external_id string, name string, description string, source string, "
    "labels array<string>, metadata map<string,string>, data_set_id bigint, last_updated_time bigint"
)
DESIRED_SCHEMA = (
    "external_id string, parent_external_id string, name string, description string, source string, "
    "labels array<string>, metadata map<string,string>"
)


def test_sync_plan_actions_and_rerun(spark):
    stored = spark.createDataFrame(
        [
            (1, "root", None, "Root", None, "S", ["l"], {}, None, 0),
            (2, "moved", "root", "M", None, "S", ["l"], {"k": "v"}, None, 0),
            (3, "gone", "root", "G", None, "S", [], {}, None, 0),
            (4, "same", "root", "S", None, "S", ["b", "a"], {"k": "v"}, None, 0),
            (5, "other", None, "O", None, "S", [], {}, None, 0),
            (6, "old_orphan", "nowhere", "X", None, "S", [], {}, None, 0),
        ],
        ASSET_SCHEMA,
    )
    desired = spark.createDataFrame(
        [
            ("root", None, "Root", None, "S", ["l"], {}),
            ("mid", "root", "Mid", None, "S", [], {}),
            ("moved", "mid", "M", None, "S", ["l"], {"k": "v"}),
            ("same", "root", "S", None, "S", ["a", "b"], {"k": "v"}),
            ("lost", "unknown", "L", None, "S", [], {}),
        ],
        DESIRED_SCHEMA,
    )
    plan = {r["external_id"]: r["action"] for r in H.sync_plan(desired, stored).collect()}
    assert plan == {"root": "unchanged", "mid": "insert", "moved": "update", "same": "unchanged",
                    "gone": "delete", "lost": "rejected"}
    applied = H.apply_sync(stored, H.sync_plan(desired, stored), 77).checkpoint(eager=True)
    again = {r["action"] for r in H.sync_plan(desired, applied).collect()}
    assert again <= {"unchanged", "rejected"}
    assert applied.filter(F.col("external_id") == "other").count() == 1


def test_forest_changes_turn_one_forest_into_the_other(spark):
    row = lambda key, parent, name="n": (key, parent, name, None, "S", ["b", "a"], {"k": "v"})
    old = [row("root", None), row("a", "root"), row("a1", "a"), row("a2", "a1"), row("lost", "nowhere"), row("lost1", "lost"), row("c", "d"), row("d", "c")]
    new = [row("root", None), row("a", "gone"), row("a1", "a"), row("a2", "root"), row("lost", "root", "m"), row("lost1", "lost"), row("c", "root"), row("d", "c")]
    old, new = (spark.createDataFrame(rows, DESIRED_SCHEMA) for rows in (old, new))
    found = {r.external_id: (r.action, r.parent_external_id) for r in H.forest_changes(old, new).collect()}
    assert found == {
        "a": ("delete", "root"), "a1": ("delete", "a"), "a2": ("update", "root"), "lost": ("insert", "root"),
        "lost1": ("insert", "lost"), "c": ("insert", "root"), "d": ("insert", "c"),
    }
    assert H.forest_changes(new, new).isEmpty()


def test_delta_writes_changed_assets_only(spark, small, warehouse):
    last_run = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    found = assets.asset_hierarchy_delta(spark, small, warehouse, last_run)
    table = tables.KeyedTable(spark, f"{warehouse}/assets", assets.STORE_SCHEMA)
    before = {r.external_id: r for r in table.read(before=2).collect()}
    after = {r.external_id: r for r in found["assets"].collect()}
    full = {r.external_id: r for r in H.reachable(assets.desired_forest(spark, small)).collect()}
    assert set(after) == set(full)
    assert all((after[k].parent_external_id, after[k].name, after[k].metadata) == (v.parent_external_id, v.name, v.metadata) for k, v in full.items())
    changes = {r.external_id: r.action for r in found["changes"].collect()}
    assert changes and {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)} == set(changes)
    written = spark.read.parquet(f"{warehouse}/assets/load_run=2").count()
    assert written == len(changes) < len(full)
    late = datetime.datetime(2100, 1, 1, tzinfo=datetime.timezone.utc)
    assert assets.asset_hierarchy_delta_job(spark, small, last_run=late).isEmpty()
