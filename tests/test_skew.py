"""Hot keys and partitioning: results stay exact when one key or instant holds a large share of rows."""

import datetime
import random

from millrace.operators import hierarchy as H
from millrace.sources import raw as R


def skewed_rows(spark):
    # Made-up landings: a third of all rows are versions of one key, and a burst of rows lands at one instant.
    rnd = random.Random(7)
    base = datetime.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else f"k{i % 400}"
        lut = rnd.randint(1, 10_000)
        landed = base + datetime.timedelta(seconds=0 if i % 5 == 0 else rnd.randint(0, 3600))
        rows.append((key, "db", "t", lut, landed, f'{{"v": {lut}}}'))
    rows += rows[:50]
    return spark.createDataFrame(
        rows, "row_key string, db_name string, table_name string, last_updated_time bigint, landed_at timestamp, columns string"
    ), rows


def test_current_rows_and_late_rows_exact_under_skew(spark):
    df, rows = skewed_rows(spark)
    newest = {}
    for r in rows:
        newest[r[0]] = max(newest.get(r[0], 0), r[3])
    got = {r["row_key"]: r["last_updated_time"] for r in R.current_rows(df.repartition(13)).collect()}
    assert got == newest
    distinct = set(rows)
    late_want = {}
    for r in distinct:
        late = any(s[4] < r[4] and s[3] > r[3] for s in distinct)
        late_want.setdefault(r[0], []).append((r[3], late))
    want = {
        k: (sum(1 for _, f in v if f), any(f for t, f in v if t == newest[k]))
        for k, v in late_want.items()
        if any(f for _, f in v)
    }
    audit = R.late_row_audit(df.repartition(7, "landed_at"))
    assert {r["row_key"]: (r["late_rows"], r["current_is_late"]) for r in audit.collect()} == want


def test_walk_does_not_depend_on_partitioning(spark):
    # Made-up forest: one root with many children (a hot parent) and a few deep chains.
    edges = [("root", None)] + [(f"c{i}", "root") for i in range(500)]
    edges += [(f"d{j}_{i}", f"d{j}_{i - 1}" if i else f"c{j}") for j in range(5) for i in range(30)]
    nodes = spark.createDataFrame(edges, "node string, parent string")
    a = sorted(map(tuple, H.walk(nodes, paths=False).select("node", "top", "depth", "status").collect()))
    b = sorted(map(tuple, H.walk(nodes.repartition(9, "parent"), paths=False).select("node", "top", "depth", "status").collect()))
    assert a == b
    depths = {n: d for n, _, d, _ in a}
    assert depths["d4_29"] == 31 and depths["c0"] == 1 and all(s == "ok" for *_, s in a)
