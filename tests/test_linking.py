"""Name links, lookups and label registries."""

from pyspark.sql import functions as F

from millrace.operators import linking

ASSETS = "id bigint, name string, last_updated_time bigint, labels array<string>"


def assets(spark):
    # Made-up assets: a repeated name (newest wins, then larger id), a lower-case copy, an unlabelled asset.
    return spark.createDataFrame(
        [
            (1, "PUMP-1", 10, ["label:equipment"]),
            (2, "PUMP-1", 20, ["label:equipment"]),
            (3, "PUMP-1", 20, ["label:functional-location"]),
            (4, "pump-1", 99, ["label:equipment"]),
            (5, "LOC-9", 5, ["label:critical"]),
            (6, "LOC-8", 5, None),
            (7, "000123", 5, ["label:equipment"]),
        ],
        ASSETS,
    )


def test_lookup_prefers_newest_then_largest_id(spark):
    lookup = {r["link_name"]: r["asset_id"] for r in linking.name_lookup(assets(spark)).collect()}
    assert lookup == {"PUMP-1": 3, "pump-1": 4, "000123": 7}
    everything = {r["link_name"]: r["asset_id"] for r in linking.name_lookup(assets(spark), labels=None).collect()}
    assert everything["LOC-9"] == 5 and everything["LOC-8"] == 6


def test_link_one_keeps_every_row_and_matches_exactly(spark):
    refs = spark.createDataFrame(
        [("a", "PUMP-1"), ("b", " PUMP-1"), ("c", "123"), ("d", None), ("e", "PUMP-1")], "k string, ref string"
    )
    out = {r["k"]: r["asset_id"] for r in linking.link_one(refs, F.col("ref"), linking.name_lookup(assets(spark))).collect()}
    assert out == {"a": 3, "b": None, "c": None, "d": None, "e": 3}


def test_link_many_distinct_or_ordered(spark):
    refs = spark.createDataFrame(
        [("h", ["000123", "PUMP-1", "PUMP-1", "nope"]), ("i", ["PUMP-1", "000123", "PUMP-1"]), ("j", [])],
        "k string, refs array<string>",
    )
    lookup = linking.name_lookup(assets(spark))
    distinct = {r["k"]: r["asset_ids"] for r in linking.link_many(refs, "k", "refs", lookup, True).collect()}
    ordered = {r["k"]: r["asset_ids"] for r in linking.link_many(refs, "k", "refs", lookup, False).collect()}
    assert distinct == {"h": [3, 7], "i": [3, 7], "j": []}
    assert ordered == {"h": [7, 3, 3], "i": [3, 7, 3], "j": []}


def test_duplicate_keys_among_targets(spark):
    dups = linking.duplicate_keys(linking.filter_labels(assets(spark))).collect()
    assert [(r["name"], r["copies"], r["ids"]) for r in dups] == [("PUMP-1", 3, [1, 2, 3])]


def test_attach_labels_keeps_registered_in_order(spark):
    a = spark.createDataFrame(
        [(1, ["b", "x", "a", "b"]), (2, None), (3, ["x"])], "id bigint, labels array<string>"
    )
    reg = spark.createDataFrame([("a",), ("b",)], "external_id string")
    got = {r["id"]: r["labels"] for r in linking.attach_labels(a, reg).collect()}
    assert got == {1: ["b", "a"], 2: [], 3: []}


def test_dataset_id_needs_exactly_one_match(spark):
    ds = spark.createDataFrame([(1, "ds:a"), (2, "ds:b"), (3, "ds:b")], "id bigint, external_id string")
    assert linking.dataset_id(ds, "ds:a") == 1
    assert linking.dataset_id(ds, None) is None
    for bad in ("ds:b", "ds:none"):
        try:
            linking.dataset_id(ds, bad)
        except ValueError:
            continue
        raise AssertionError(f"{bad} should fail")
    rows = {r["external_id"]: (r["matches"], r["id"]) for r in linking.resolve_dataset(ds, ["ds:a", "ds:b", "ds:c"]).collect()}
    assert rows == {"ds:a": (1, 1), "ds:b": (2, None), "ds:c": (0, None)}


def test_lookup_can_refuse_repeated_names(spark):
    import pytest

    with pytest.raises(linking.DuplicateNames):
        linking.name_lookup(assets(spark), on_duplicate="error")
    unique = assets(spark).filter("id != 1 and id != 2")
    assert {r["link_name"] for r in linking.name_lookup(unique, on_duplicate="error").collect()} == {"PUMP-1", "pump-1", "000123"}


def test_link_many_broadcast_and_shuffle_paths_agree(spark):
    refs = spark.createDataFrame(
        [("h", ["000123", "PUMP-1", None, "PUMP-1", "nope"]), ("i", ["PUMP-1", "000123", "PUMP-1"]), ("j", []), ("k", None)],
        "k string, refs array<string>",
    )
    lookup = linking.name_lookup(assets(spark))
    for distinct in (True, False):
        small = {r["k"]: r["asset_ids"] for r in linking.link_many(refs, "k", "refs", lookup, distinct).collect()}
        large = {r["k"]: r["asset_ids"] for r in linking.link_many(refs, "k", "refs", lookup, distinct, max_broadcast_bytes=0).collect()}
        assert small == large
        assert small["j"] == [] and small["k"] == []
