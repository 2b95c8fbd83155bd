"""Typed access to JSON payloads held as Spark VARIANT values.

A raw payload is parsed once with ``try_parse_json``; every field is then read
with variant expressions that run inside whole-stage code generation.  A field
can be missing (SQL NULL), JSON null (a variant null) or of any JSON type, and
the jobs tell these cases apart instead of coercing: ``try_variant_get`` alone
would turn the number 12 into the string "12".
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse(col: Column | str) -> Column:
    """Payload text to VARIANT; text that is not JSON gives NULL."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


def _path(name: str) -> str:
    # Field names may hold characters that the dotted form cannot express.
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, name: str) -> Column:
    """The sub-variant of field ``name``; SQL NULL when missing or ``v`` is no object."""
    return F.try_variant_get(v, _path(name), "variant")


def path(v: Column, *names: str) -> Column:
    """The sub-variant reached through nested object fields."""
    return F.try_variant_get(v, "$" + "".join(_path(n)[1:] for n in names), "variant")


def json_type(x: Column) -> Column:
    """Spark's type name of a variant value: STRING, BIGINT, OBJECT<...>, VOID for null.

    It walks the whole value, so it is only used on values expected to be scalars.
    """
    return F.schema_of_variant(x)


def is_string(x: Column) -> Column:
    return F.coalesce(json_type(x) == F.lit("STRING"), F.lit(False))


def is_number(x: Column) -> Column:
    return F.coalesce(json_type(x).rlike(NUMBER_TYPES), F.lit(False))


def is_object(x: Column) -> Column:
    """True for a JSON object.

    A cast to an empty struct succeeds exactly for objects and reads none of
    their fields, so the test costs the same for a small or a large object
    (unlike ``schema_of_variant``, which walks the whole value).
    """
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def is_array(x: Column) -> Column:
    return as_array(x).isNotNull()


def is_null(x: Column) -> Column:
    """JSON null (present, but null)."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def as_string(x: Column) -> Column:
    """The text of a JSON string; NULL for every other type."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def as_long_truncated(x: Column) -> Column:
    """A JSON number truncated toward zero; NULL for other types or beyond 64 bits."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "bigint"))


NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?(E[-+]?[0-9]+)?$"
# The tokens of JSON text: strings, numbers, and whatever stands between them.
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++'
# A number inside JSON text that isn't in plain form: it has an exponent or ends in a fractional zero.
UNPLAIN_INSIDE = r"[0-9]E[-+]?[0-9]|\.[0-9]*0[,\]}]"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once: inside lambdas Spark does not share repeated subexpressions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without_exponent(text: Column) -> Column:
    """``1.5E-20`` or ``1.0E30`` written out; every digit is kept."""
    part = [F.regexp_extract(text, r"^(-?)([0-9]+)\.?([0-9]*)E([-+]?[0-9]+)$", i) for i in range(1, 5)]
    digits = F.concat(part[1], part[2])
    point = F.length(part[1]) + part[3].cast("int")  # digits before the decimal point
    padded = F.rpad(digits, F.greatest(point, F.length(digits)), "0")
    written = F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.concat(F.substr(padded, F.lit(1), point), F.lit("."), F.substr(padded, point + 1), F.lit("0"))
    )
    return F.concat(part[0], written)


def _plain_number(text: Column) -> Column:
    """Number text in plain decimal form without trailing fractional zeros.

    Parsed JSON numbers are already plain, except doubles (numbers written
    with an exponent), which render as ``100000.0`` or ``1.0E-7``.
    """
    expanded = F.when(text.contains("E"), _without_exponent(text)).otherwise(text)
    return F.regexp_replace(F.regexp_replace(expanded, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0+$", "")


def _plain_numbers_inside(text: Column) -> Column:
    """JSON text with every number outside strings in plain decimal form."""
    tokens = F.regexp_extract_all(text, F.lit(JSON_TOKEN), F.lit(0))
    return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(NUMBER_TEXT), _plain_number(t)).otherwise(t)), "")


def stringify(x: Column) -> Column:
    """Any JSON value as metadata text.

    Strings unquoted and untouched, booleans ``true``/``false``, numbers in
    plain decimal form without trailing fractional zeros (``24.0`` gives
    ``24``, ``1e5`` gives ``100000``), objects and arrays as compact JSON with
    sorted keys and the same numbers inside, JSON null as ``''``.  A missing value stays NULL so callers
    can tell it apart.  The type test runs only on number-shaped text, so a
    JSON string such as ``"1E5"`` is kept as written.
    """

    def render(text: Column) -> Column:
        number = text.rlike(NUMBER_TEXT) & is_number(x)
        nested = text.rlike(r"^[\[{]") & text.rlike(UNPLAIN_INSIDE) & ~is_string(x)
        return F.when(number, _plain_number(text)).when(nested, _plain_numbers_inside(text)).otherwise(text)

    rendered = _bind(F.coalesce(F.try_variant_get(x, "$", "string"), F.lit("")), render)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(rendered)


def as_object_map(x: Column) -> Column:
    """An object as ``map<string,variant>``; NULL for other types."""
    return F.try_variant_get(x, "$", "map<string,variant>")


def as_array(x: Column) -> Column:
    """An array as ``array<variant>``; NULL for other types."""
    return F.try_variant_get(x, "$", "array<variant>")


def collection_results(v: Column, collection: str) -> Column:
    """``<collection>.results`` as an array, only where the collection is an object.

    A missing collection, a bare array in its place or a ``results`` that is no
    array gives NULL.
    """
    coll = field(v, collection)
    return F.when(is_object(coll), as_array(field(coll, "results")))
