"""Column expressions over payloads: typed reads, text rendering, dates, paths, keys."""

import json

from pyspark.sql import functions as F

from millrace.functions import dates as D
from millrace.functions import metadata as M
from millrace.functions import paths as P
from millrace.functions import variant as V
from millrace.operators import validate
from millrace.sources import odata


def one(spark, payload, expr):
    df = spark.createDataFrame([(payload,)], "s string").select(V.parse("s").alias("v"))
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


def test_stringify_renders_every_json_type(spark):
    payload = json.dumps(
        {"s": " padded æøå ", "t": True, "n": None, "i": 24.0, "d": 1937.50, "big": 1767618469624.9,
         "o": {"z": 3.0, "a": [1.50, "2.0"]}, "e": []}
    )
    got = one(spark, payload, lambda v: M.pack(v))
    assert got["s"] == " padded æøå "
    assert got["t"] == "true"
    assert got["n"] == ""
    assert got["i"] == "24"
    assert got["d"] == "1937.5"
    assert got["big"] == "1767618469624.9"
    assert got["o"] == '{"a":[1.5,"2.0"],"z":3}'
    assert got["e"] == "[]"


def test_pack_drops_prefixes_and_names_case_sensitively(spark):
    payload = json.dumps({"exclude__a": 1, "Exclude__b": 2, "to_X": {}, "__metadata": {}, "k": "v"})
    assert one(spark, payload, lambda v: M.pack(v, ("exclude__",))) == {
        "Exclude__b": "2", "to_X": "{}", "__metadata": "{}", "k": "v"
    }
    assert one(spark, payload, lambda v: M.pack(v, ("to_", "exclude__"), ("__metadata",))) == {"Exclude__b": "2", "k": "v"}
    assert one(spark, json.dumps({"exclude__only": 1}), lambda v: M.pack(v, ("exclude__",))) == {}


def test_overlay_replaces_same_named_keys(spark):
    payload = json.dumps({"source:lastUpdatedTime": "old", "a": "1"})
    got = one(spark, payload, lambda v: M.overlay(M.pack(v), {"source:lastUpdatedTime": F.lit("5")}))
    assert got == {"a": "1", "source:lastUpdatedTime": "5"}


def test_typed_numbers_truncate_and_never_coerce(spark):
    cases = {"12.9": 12, "-12.9": -12, '"12"': None, "true": None, "null": None, "1e30": None, "7": 7}
    for text, want in cases.items():
        assert one(spark, '{"x": %s}' % text, lambda v: V.as_long_truncated(V.field(v, "x"))) == want, text
    assert one(spark, "{}", lambda v: V.as_long_truncated(V.field(v, "x"))) is None


def test_mandatory_string_reasons(spark):
    cases = {'{"id": "a"}': None, '{"id": ""}': None, '{"id": null}': "null", '{"id": 4000}': "not_string", "{}": "missing"}
    for payload, want in cases.items():
        assert one(spark, payload, lambda v: validate.string_field_error(V.field(v, "id"))) == want, payload


def test_odata_dates(spark):
    cases = {
        "/Date(1663128000000+0120)/": 1663128000000,
        "/Date(-1663128000000)/": 1663128000000,
        "/Date(0)/": None,
        "2022-09-14": None,
        "": None,
        "/Date(99999999999999999999999)/": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["ms"] for r in df.select("s", D.odata_epoch_ms(F.col("s")).alias("ms")).collect()}
    assert got == cases


def test_normalize_dates_only_exact_long_forms(spark):
    cases = {
        "/Date(1663128000000)/": "2022-09-14T04:00:00Z",
        "/Date(1663128000120)/": "2022-09-14T04:00:00.120Z",
        "/Date(16631280000)/": "/Date(16631280000)/",
        "/Date(1663128000000+0000)/": "/Date(1663128000000+0000)/",
        "x /Date(1663128000000)/": "x /Date(1663128000000)/",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["n"] for r in df.select("s", D.normalize_date(F.col("s")).alias("n")).collect()}
    assert got == cases


def test_iso_times_need_an_offset(spark):
    cases = {
        "2022-09-14T06:00:00+02:00": (1663128000000, True),
        "2022-09-14T04:00:00Z": (1663128000000, True),
        "2022-09-14T04:00Z": (1663128000000, True),
        "2022-09-14T04:00:00.5-01:00": (1663131600500, True),
        "2022-09-14": (None, False),
        "2022-09-14T04:00:00": (None, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    rows = df.select("s", D.iso_epoch_ms(F.col("s")).alias("ms"), D.iso_is_valid(F.col("s")).alias("ok")).collect()
    assert {r["s"]: (r["ms"], r["ok"]) for r in rows} == cases


def test_path_values_and_join(spark):
    payload = json.dumps(
        {"c": {"results": [{"k": "a"}, 7, {"k": 1}, {"x": "y"}, {"k": "b"}, {"k": "a"}]}, "bare": [{"k": "z"}], "s": {"results": {}}}
    )
    assert one(spark, payload, lambda v: P.path_values(v, "c", "k")) == ["a", "b", "a"]
    assert one(spark, payload, lambda v: P.path_join(v, "c", "k")) == "a;b;a"
    assert one(spark, payload, lambda v: P.path_join(v, "bare", "k")) is None
    assert one(spark, payload, lambda v: P.path_join(v, "s", "k")) == ""
    assert one(spark, payload, lambda v: P.path_join(v, "missing", "k")) is None


def test_children_keep_array_positions(spark):
    payload = json.dumps({"c": {"results": [{"a": 1}, 7, {"b": 2}]}})
    got = one(spark, payload, lambda v: F.transform(P.children(v, "c"), lambda e: e["position"]))
    assert got == [0, 2]
    assert one(spark, json.dumps({"c": [{"a": 1}]}), lambda v: P.children(v, "c")) is None


def test_row_key_parts(spark):
    cases = {
        '{"Mandt": "1", "Measurement": "23"}': "123",
        '{"Mandt": "1", "Measurement": null}': "1extractorDefaultKey",
        '{"Mandt": "1"}': "1",
        '{"Mandt": 100, "Measurement": {"a": 1}}': "100",
        '{"Mandt": true, "Measurement": 2.50}': "true2.5",
    }
    for payload, want in cases.items():
        assert one(spark, payload, lambda v: odata.row_key(v, ("Mandt", "Measurement"))) == want, payload


def test_exponent_numbers_are_expanded_but_strings_kept(spark):
    payload = '{"a": 1e5, "b": 1.5E-7, "c": "1E5", "d": -2.50e2, "e": 1e30}'
    got = one(spark, payload, lambda v: M.pack(v))
    assert got["a"] == "100000" and got["b"] == "0.00000015" and got["c"] == "1E5" and got["d"] == "-250"
    assert got["e"] == "1" + "0" * 30


def test_numbers_inside_objects_and_arrays_are_plain(spark):
    payload = '{"a": [1e5, 2.50, {"k": -1.5e-20}], "b": "[1E5, 2.0]", "c": ["1.0E5, 2.0]", 3.0]}'
    got = one(spark, payload, lambda v: M.pack(v))
    assert got["a"] == '[100000,2.5,{"k":-0.000000000000000000015}]'
    assert got["b"] == "[1E5, 2.0]" and got["c"] == '["1.0E5, 2.0]",3]'


def test_long_escaped_text_beside_an_exponent(spark):
    text = "line\\n" * 20000
    got = one(spark, '{"a": ["%s", 1e5]}' % text, lambda v: M.pack(v))
    assert got["a"] == '["%s",100000]' % text
