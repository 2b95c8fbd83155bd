"""Costs per location compared with a plain-Python roll-up, over whole small tables and a forest with a cycle."""

import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from millrace.plans import costs
from tests import bruteforce as B
from tests.conftest import raw_rows

NAMES = ("raw_workorders", "raw_locations", "raw_equipment")


def named(rows, field):
    found = defaultdict(list)
    for row in B.current(rows):
        record = B.parse(row["columns"])
        if isinstance(record, dict) and isinstance(record.get(field), str):
            found[record[field]].append(record)
    return {name: records[0] for name, records in found.items() if len(records) == 1}


def rolled_up(workorders, locations, equipment):
    places, machines = named(locations, "Functionallocation"), named(equipment, "Equipment")
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for row in B.current(workorders):
        order = B.parse(row["columns"])
        order = order if isinstance(order, dict) else {}
        cost = float(order["PlannedCost"]) if isinstance(order.get("PlannedCost"), Decimal) else 0.0
        at = B.string(order.get("TechnicalObjectLabel"))
        if at not in places:
            at = B.string(machines.get(at, {}).get("Parentreference"))
        at = at if at in places else None
        plant, kind = B.string(places.get(at, {}).get("Maintenanceplant")), B.string(order.get("MaintenanceOrderType"))
        want[at, plant, kind][1] += cost
        seen, above = set(), at
        while above not in seen and (above in places or not seen):
            seen.add(above)
            above = B.string(places.get(above, {}).get("Superiorfunctionallocation"))
        for place in seen:
            want[place, plant, kind][0] += 1
            want[place, plant, kind][2] += cost
    return {key: tuple(values) for key, values in want.items()}


def assert_rolled_up(result, want):
    got = {(r.location, r.plant, r.order_type): (r.orders, r.direct_cost, r.total_cost) for r in result.collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_costs_of_whole_tables(spark, data_root, size):
    folder = os.path.join(data_root, size)
    tables = [B.load(os.path.join(folder, f"{name}.parquet")) for name in NAMES]
    assert_rolled_up(costs.workorder_cost_by_location_job(spark, folder), rolled_up(*tables))


def test_cycles_orphans_and_repeated_names(spark):
    # a -> b -> c -> a is a cycle with d below it; e hangs on an unknown place and f is there twice.
    parents = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "gone"), ("f", None), ("f", "e"), ("g", "e"), ("h", "h")]
    places = [(f"l{i}", 1, json.dumps({"Functionallocation": n, "Superiorfunctionallocation": p, "Maintenanceplant": "P" + n})) for i, (n, p) in enumerate(parents)]
    machines = [("q1", 1, json.dumps({"Equipment": "m", "Parentreference": "g"})), ("q2", 1, json.dumps({"Equipment": "n", "Parentreference": "f"}))]
    labels = ["a", "d", "e", "f", "g", "h", "m", "n", None, 5]
    orders = [(f"o{i}", 1, json.dumps({"TechnicalObjectLabel": x, "PlannedCost": 2**i})) for i, x in enumerate(labels)]
    orders += [("text", 1, json.dumps({"TechnicalObjectLabel": "a", "PlannedCost": "7"})), ("broken", 1, "{")]
    frames = [raw_rows(spark, rows) for rows in (orders, places, machines)]
    plain = [[dict(zip(("row_key", "last_updated_time", "columns"), r)) for r in rows] for rows in (orders, places, machines)]
    assert_rolled_up(costs.cost_by_location(*frames), rolled_up(*plain))
