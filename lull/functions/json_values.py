"""Extract the type and top-level members of strings that contain exactly one strict JSON value.

Input is parsed in the JVM into ``VARIANT`` values, which distinguish ``"{}"`` from ``{}``. Only
input that Spark rejects or would alter falls back to :mod:`lull.functions.json_source`.

Spark's parser stops after the first value and ignores trailing content. To detect this, the input
is wrapped in an array with its own checksum appended as a sentinel. The checksum is parsed as the
second element only if the input is exactly one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    is_valid_utf8,
    json_tuple,
    lit,
    struct,
    transform_values,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from lull.functions.columns import with_columns_once, with_independent_columns_once
from lull.functions.json_source import outline

# The JSON type of a variant. The cast detects an object without inspecting its members.
_JSON_TYPE = """
    CASE WHEN try_cast({0} AS struct<>) IS NOT NULL THEN 'object'
    WHEN {0} IS NOT NULL THEN coalesce(
        try_element_at(
            map('STRING', 'string', 'ARRAY', 'array', 'BOOLEAN', 'boolean', 'VOID', 'null'),
            substring_index(schema_of_variant({0}), '<', 1)),
        'number') END"""
_SCALAR_TEXT = """
    CASE WHEN `{0}_type` = 'null' THEN 'null'
    WHEN `{0}_type` NOT IN ('object', 'array') THEN cast(`{0}_value` AS string) END"""

_HIGH = r"\\u[dD][89abAB].."
_LOW = r"\\u[dD][c-fC-F].."
# Spark replaces a lone surrogate with a question mark. An escaped backslash may mask one.
_LONE_SURROGATE = rf"{_HIGH}(?!{_LOW})|{_LOW}(?<!{_HIGH}{_LOW})|\\{_HIGH}"


def with_members(
    df: DataFrame,
    name: str,
    text: Column,
    members: Sequence[str],
    spelled: Sequence[str] = (),
) -> DataFrame:
    """Parse the JSON in ``text`` into the columns ``<name>_type`` and ``<name>_text``.

    The type is null unless the input is exactly one value. For strings, the text is the decoded
    content. Each of ``members`` also gets ``<name>_<member>_type`` and ``_text``, null if missing.
    Duplicate keys resolve to the last value. Non-string members are returned as compact JSON, with
    numbers preserved to double precision, or verbatim for the members listed in ``spelled``.
    """
    prefixes = [name, *(f"{name}_{member}" for member in members)]
    member_values = (
        try_variant_get("_value", f"$['{member}']", "variant") for member in members
    )
    values = {
        f"{p}_value": value
        for p, value in zip(prefixes, [col("_value"), *member_values])
    }
    types = {f"{p}_type": expr(_JSON_TYPE.format(f"`{p}_value`")) for p in prefixes}
    parsed = _with_variant(df, text)
    needs_fallback = _needs_fallback_parse(text)
    if members:
        parsed = parsed.select("*", json_tuple(text, *members).alias(*prefixes[1:]))

    texts, output_columns = {}, {}
    for prefix, member in zip(prefixes, [None, *members]):
        native_text = expr(_SCALAR_TEXT.format(prefix))
        if member is not None:
            # Serializing a variant keeps long decimals, but reorders members and turns 7.0 into 7.
            raw_types = (
                ["object", "array", "number"]
                if member in spelled
                else ["object", "array"]
            )
            raw_json = when(col(f"{prefix}_type").isin(raw_types), col(prefix))
            needs_fallback |= (
                raw_json.rlike(r"[^-\d]")
                if member in spelled
                else raw_json.contains('Infinity"')
            )
            native_text = coalesce(raw_json, native_text)
        texts[f"{prefix}_text"] = native_text
        fallback = (
            col("_outline") if member is None else col("_outline.members")[member]
        )
        for field in ("type", "text"):
            output_columns[f"{prefix}_{field}"] = coalesce(
                fallback[field], f"{prefix}_{field}"
            )

    for columns in (values, types, texts):
        parsed = with_independent_columns_once(parsed, columns)
    pruned = with_columns_once(parsed, _doubtful=needs_fallback).select(
        *df.columns, *output_columns, "_doubtful"
    )
    reparsed = with_columns_once(pruned, _outline=outline(when(col("_doubtful"), text)))
    output_struct = struct(
        *(column.alias(alias) for alias, column in output_columns.items())
    )
    return reparsed.select(*df.columns, inline(array(output_struct)))


def with_member_types(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the column ``name``, mapping each key to its JSON type if ``text`` is a single object."""
    parsed = _with_variant(df, text)
    reparsed = with_columns_once(
        parsed, _outline=outline(when(_needs_fallback_parse(text), text))
    )
    fallback_types = transform_values(
        "_outline.members", lambda _, member: member["type"]
    )
    members_sql = "try_cast(_value AS map<string, variant>)"
    native_types = expr(
        f"transform_values({members_sql}, (_, one) -> {_JSON_TYPE.format('one')})"
    )
    return with_columns_once(
        reparsed, **{name: coalesce(fallback_types, native_types)}
    ).drop("_value", "_outline")


def _with_variant(df: DataFrame, text: Column) -> DataFrame:
    checksum = xxhash64(text)
    pair = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    is_single_value = try_variant_get("_pair", "$[1]", "bigint") == checksum
    value = when(
        is_single_value & is_valid_utf8(text), variant_get("_pair", "$[0]", "variant")
    )
    return with_columns_once(df, _pair=pair, _value=value).drop("_pair")


def _needs_fallback_parse(text: Column) -> Column:
    return col("_value").isNull() | (text.contains("\\u") & text.rlike(_LONE_SURROGATE))
