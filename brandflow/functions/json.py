"""JSON gates and typed member access over Spark's VARIANT type.

A body passes the strict gate when, without surrounding JSON white space, it
is exactly one RFC 8259 value.  Spark's JSON parser is strict about the value
itself (no single quotes, NaN, comments, leading zeros, raw control
characters or byte-order mark) but stops reading after the first complete
value.  Two cheap wrappings close that gap:

* ``[`` + text + ``]`` parses to a one-element array only when nothing but
  a closing bracket can follow the first value;
* ``{"k":`` + text + ``}`` fails when a closing bracket follows it.

Together they accept exactly the texts that hold one JSON value.  The
parsed element is kept as a VARIANT, so members keep their JSON types
(string, integer, decimal, double, boolean, null, object, array).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.functions.text import strip_json_whitespace

# Kinds of message body, as classified by ``body_kind``.
EMPTY, NULL_LITERAL, OBJECT, ARRAY, SCALAR, INVALID = (
    "empty",
    "null",
    "object",
    "array",
    "scalar",
    "invalid",
)

_INTEGRAL_TAGS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def computed_once(expensive: Column) -> Column:
    """Mark an expensive column (a parse, a cast of a whole document) so that it
    is evaluated once per row where it is defined.

    Without this, a later filter on a column derived from it is pushed below
    its definition with the expression substituted in, and each reference
    re-evaluates it.  The guard is always true but not deterministic, which is
    what stops the optimizer from moving filters through it or copying it.
    """
    return F.when(F.spark_partition_id() >= 0, expensive)


def with_json_body(
    df: DataFrame, text: str = "text", kind: str = "kind", doc: str = "doc"
) -> DataFrame:
    """Add the body's kind and, for objects, the parsed document.

    ``kind`` is one of empty, null, object, array, scalar or invalid (null
    when the text is null); ``doc`` is the object as a VARIANT, else null.
    """
    t = F.col(text)
    wrapped = computed_once(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))))
    df = df.withColumn("__json_arr", wrapped)
    arr = F.col("__json_arr")
    first = F.variant_get(arr, "$[0]", "variant")
    single = (
        arr.isNotNull()
        & first.isNotNull()
        & F.variant_get(arr, "$[1]", "variant").isNull()
    )
    closed = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNotNull()
    exact = F.when(single, closed).otherwise(F.lit(False))
    trimmed = strip_json_whitespace(t)
    head = F.substring(trimmed, 1, 1)
    kind_col = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(trimmed == "", F.lit(EMPTY))
        .when(~exact, F.lit(INVALID))
        .when(head == "{", F.lit(OBJECT))
        .when(head == "[", F.lit(ARRAY))
        .when(trimmed == "null", F.lit(NULL_LITERAL))
        .otherwise(F.lit(SCALAR))
    )
    df = df.withColumn(kind, computed_once(kind_col))
    return df.withColumn(doc, computed_once(F.when(F.col(kind) == OBJECT, first))).drop("__json_arr")


def member(doc: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL NULL when the path is absent."""
    return F.variant_get(doc, path, "variant")


def type_tag(x: Column) -> Column:
    """Spark's type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<..>``)."""
    return F.schema_of_variant(x)


def is_json_null(x: Column) -> Column:
    return F.is_variant_null(x)


def is_object(x: Column) -> Column:
    """True when the VARIANT holds a JSON object (cheap: no schema walk)."""
    return F.try_variant_get(x, "$", "struct<probe__:variant>").isNotNull() & ~F.is_variant_null(x)


def is_array(x: Column) -> Column:
    """True when the VARIANT holds a JSON array."""
    return F.try_variant_get(x, "$", "array<variant>").isNotNull() & ~F.is_variant_null(x)


def json_type(x: Column) -> Column:
    """JSON type name: object, array, string, number, boolean or null."""
    tag = type_tag(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(tag == "VOID", F.lit("null"))
        .when(tag == "STRING", F.lit("string"))
        .when(tag == "BOOLEAN", F.lit("boolean"))
        .when(tag.startswith("OBJECT"), F.lit("object"))
        .when(tag.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def is_number_tag(tag: Column) -> Column:
    return tag.isin(*_INTEGRAL_TAGS, "FLOAT", "DOUBLE") | tag.startswith("DECIMAL")


def is_integer_tag(tag: Column) -> Column:
    """True for values written as JSON integers (no fraction or exponent)."""
    return tag.isin(*_INTEGRAL_TAGS)


def string_value(x: Column) -> Column:
    """The text of a VARIANT that is a JSON string, else null."""
    return F.when(type_tag(x) == "STRING", F.variant_get(x, "$", "string"))


def string_at(doc: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON string, exact text; else null."""
    return string_value(member(doc, path))


def integer_at(doc: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON integer, as bigint; else null."""
    x = member(doc, path)
    return F.when(is_integer_tag(type_tag(x)), F.try_variant_get(x, "$", "bigint"))


def number_at(doc: Column, path: str) -> Column:
    """The member at ``path`` when it is any JSON number, as double; else null."""
    x = member(doc, path)
    return F.when(is_number_tag(type_tag(x)), F.try_variant_get(x, "$", "double"))


def boolean_at(doc: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON boolean; else null."""
    x = member(doc, path)
    return F.when(type_tag(x) == "BOOLEAN", F.variant_get(x, "$", "boolean"))


def elements(x: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null when not an array."""
    return F.try_variant_get(x, "$", "array<variant>")


def members(x: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; else null."""
    return F.when(~F.is_variant_null(x), F.try_variant_get(x, "$", "map<string,variant>"))


# A string token, kept as it is (group 1), or white space between tokens.
_OUTSIDE_STRINGS_WS = r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]++'
# A number token (group 2) after any text without one (group 1).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_STRING_OR_NUMBER = r'"(?:[^"\\]++|\\.)*+"|(-?[0-9][0-9.eE+-]*+)'


def compact_json_text(text: Column) -> Column:
    """The same JSON text without white space between tokens; member order,
    number spelling and string contents are untouched."""
    return F.regexp_replace(text, _OUTSIDE_STRINGS_WS, "$1")


def numbers_as_strings(text: Column) -> Column:
    """The JSON text with every number in quotes, so that readers keep its spelling."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def _plain_number(token: Column) -> Column:
    """One spelling for each value: ``1e2``, ``100.0`` and ``100`` are all ``1e2``."""
    whole = F.regexp_extract(token, r"^-?([0-9]+)", 1)
    fraction = F.regexp_extract(token, r"\.([0-9]+)", 1)
    exponent = F.coalesce(F.regexp_extract(token, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.concat(whole, fraction), r"^0+|0+\z", "")
    trailing = F.length(F.regexp_extract(F.concat(whole, fraction), r"0*\z", 0))
    power = exponent - F.length(fraction) + trailing
    sign = F.when(token.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, digits, F.lit("e"), power.cast("string")))


def value_text(json: Column) -> Column:
    """A text that is equal for equal JSON values; ``json`` must come from ``to_json``
    of a VARIANT, which sorts members.  Numbers are compared by value."""
    numbers = F.filter(F.regexp_extract_all(json, F.lit(_STRING_OR_NUMBER), F.lit(1)), lambda t: t != "")
    shape = F.regexp_replace(json, _NEXT_NUMBER, "$1#")
    return F.concat(shape, F.array_join(F.transform(numbers, _plain_number), ","))


def same_value(a: Column, b: Column) -> Column:
    """Whether two ``to_json`` texts hold the same value; nulls equal only each other."""
    return a.eqNullSafe(b) | F.coalesce(value_text(a) == value_text(b), F.lit(False))


def last_value(sent: Column, key: Column) -> Column:
    """The value of ``key`` in a map that may repeat it: the last one counts."""
    place = F.array_position(F.reverse(F.map_keys(sent)), key).cast("int")
    return F.when(place > 0, F.element_at(F.map_values(sent), -place))


def with_member_texts(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the top-level members of the JSON object in ``text`` as a map to
    their values as compact JSON, with numbers and nested members as they were sent."""
    # Readers respell numbers, so they go through as strings that start with a control character.
    marked = F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0001$2"')
    df = df.withColumn("__doc", computed_once(F.try_parse_json(text))).withColumn(
        "__sent", computed_once(F.from_json(marked, "map<string,string>"))
    )

    def spelt(key: Column, value: Column) -> Column:
        json = F.to_json(value)
        sent = last_value(F.col("__sent"), key)
        nested = F.regexp_replace(sent, r'"\\u0001(-?[0-9][0-9.eE+-]*)"', "$1")
        number = F.substring(sent, 2, 2**31 - 1)
        return F.when(json.rlike(r"^[\[{]"), nested).when(json.rlike("^[-0-9]"), number).otherwise(json)

    texts = F.transform_values(members(F.col("__doc")), spelt)
    return df.withColumn(out, computed_once(texts)).drop("__doc", "__sent")


def object_text(values: Column) -> Column:
    """A map from names to JSON texts as the text of one JSON object."""
    name = lambda key: F.regexp_extract(F.to_json(F.array(key)), r"(?s)^\[(.*)\]\z", 1)
    parts = F.transform(F.map_entries(values), lambda e: F.concat(name(e["key"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def object_keys_in_order(text: Column) -> Column:
    """Distinct top-level member names of a JSON object text, first appearance first."""
    return F.array_distinct(F.json_object_keys(text))

