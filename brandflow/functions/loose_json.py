"""Mending almost-JSON objects: the faults that loose writers and copied text bring.

Four faults are mended, alone or together: a byte-order mark at the start,
strings in single quotes, ``NaN`` or infinities for values, and text after the
object.  Every other character stays as it is, and only what then passes the
strict gate counts as mended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.functions.json import OBJECT, computed_once, with_json_body
from brandflow.functions.text import JSON_WHITESPACE

BOM, QUOTES, NON_NUMBER, TRAILING = "bom", "quotes", "non_number", "trailing"
_MARK = "﻿"

# Strings in either quotes, brackets, values that are no numbers, and all other text.
_TOKEN = r"""(?s)"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[\[{}\]]|-?Infinity|NaN|[^"'\[{}\]NI-]++|."""
_NON_NUMBERS = ("NaN", "Infinity", "-Infinity")


def _double_quoted(token: Column) -> Column:
    """A single-quoted string in double quotes: ``\\'`` needs no escape there, a bare ``"`` does."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    inner = F.regexp_replace(inner, r"(?s)\\(')|(\\.|[^\\]++)", "$1$2")
    inner = F.regexp_replace(inner, r'(?s)\G((?:[^"\\]++|\\.)*+)"', r'$1\\"')
    return F.concat(F.lit('"'), inner, F.lit('"'))


def _is_single_quoted(token: Column) -> Column:
    return token.startswith("'") & (F.length(token) > 1)


def _mended(token: Column) -> Column:
    return (
        F.when(_is_single_quoted(token), _double_quoted(token))
        .when(token.isin(*_NON_NUMBERS), F.lit("null"))
        .otherwise(token)
    )


def _object_size(tokens: Column) -> Column:
    """How many tokens the first object takes: up to where its brackets are closed; 0 if they never are."""

    def step(state: Column, token: Column) -> Column:
        change = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        depth, read = state["depth"] + change, state["read"] + 1
        closed = (state["size"] == 0) & (depth == 0)
        return F.struct(
            depth.alias("depth"), read.alias("read"), F.when(closed, read).otherwise(state["size"]).alias("size")
        )

    zero = F.lit(0)
    return F.aggregate(tokens, F.struct(zero.alias("depth"), zero.alias("read"), zero.alias("size")), step, lambda s: s["size"])


def with_mended_object(df: DataFrame, text: str = "text", document: str = "document", faults: str = "faults") -> DataFrame:
    """Add ``document``, the JSON object in ``text`` with its faults mended, and the
    sorted names of these ``faults``.

    Text around the object is dropped.  Both are null if ``text`` is null or holds no
    object at its start, or one with other faults.
    """
    marked = F.startswith(text, F.lit(_MARK))
    body = F.when(marked, F.substring(F.col(text), F.lit(2), F.length(text))).otherwise(F.col(text))
    body = F.ltrim(body, F.lit(JSON_WHITESPACE))
    tokens = F.when(body.startswith("{"), F.regexp_extract_all(body, F.lit(_TOKEN), F.lit(0)))
    df = df.withColumn("__tokens", computed_once(tokens))
    df = df.withColumn("__size", computed_once(_object_size(F.col("__tokens"))))
    inside = F.slice("__tokens", F.lit(1), F.col("__size"))
    after = F.array_join(F.slice("__tokens", F.col("__size") + 1, F.size("__tokens")), "")
    found = F.array(
        F.when(marked, F.lit(BOM)),
        F.when(F.exists(inside, lambda t: t.isin(*_NON_NUMBERS)), F.lit(NON_NUMBER)),
        F.when(F.exists(inside, _is_single_quoted), F.lit(QUOTES)),
        F.when(F.trim(after, F.lit(JSON_WHITESPACE)) != "", F.lit(TRAILING)),
    )
    df = df.withColumn("__mended", computed_once(F.when(F.col("__size") > 0, F.array_join(F.transform(inside, _mended), ""))))
    df = with_json_body(df, "__mended", "__kind", "__doc")
    whole = F.coalesce(F.col("__kind") == OBJECT, F.lit(False))
    return (
        df.withColumn(document, F.when(whole, F.col("__mended")))
        .withColumn(faults, F.when(whole, F.array_compact(found)))
        .drop("__tokens", "__size", "__mended", "__kind", "__doc")
    )
