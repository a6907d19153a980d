"""Strict JSON parsing: a payload that is not entirely well-formed parses to null.

Values are read as strings, so session settings and duplicate keys cannot cause a parse failure. For duplicate keys,
the last value is used. Read this way, the string "[1]" and the array [1] are indistinguishable. Where that matters, the
payload is first *tagged*: every string is prefixed with a tag, so the first character of any value identifies its type.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from logweir.functions import ColumnOrName, as_column

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# The key is random so that a payload cannot spoof the end of the wrapper object it is parsed in.
_WRAPPER_KEY = f"w{secrets.token_hex(8)}"

_STRING_TAG = "'"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_CONTAINER_LIKE_STRING_PATTERN = r'"[\[{\\]'
_NON_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
# Maps the first character of a tagged value to its JSON type. Any other character indicates a number.
_JSON_TYPES = {
    _STRING_TAG: "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def parse_document(text: ColumnOrName, data_type: str) -> Column:
    """Parse text containing exactly one JSON value of ``data_type``; return null for anything else.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input. To detect both,
    the text is parsed inside a wrapper object, which must not be corrupt and must hold only the value and a sentinel key.
    """

    def is_valid(wrapper: Column) -> Column:
        return isnull(wrapper["damage"]) & (
            map_keys(wrapper[_WRAPPER_KEY]) == lit(["value", _WRAPPER_KEY])
        )

    wrapped = concat(
        lit(f'{{"{_WRAPPER_KEY}":{{"value":'), text, lit(f',"{_WRAPPER_KEY}":null}}}}')
    )
    parsed = from_json(
        wrapped,
        f"{_WRAPPER_KEY} map<string, {data_type}>, damage string",
        _PARSER_OPTIONS,
    )
    # ``filter`` validates and returns the wrapper with a single parse; ``when`` would parse it twice.
    return get(F.filter(array(parsed), is_valid), 0)[_WRAPPER_KEY]["value"]


def parse_batch(text: ColumnOrName, object_type: str) -> Column:
    """Parse a JSON array of objects. A single object becomes a one-element array; any other payload returns null.

    Non-object elements become null without affecting the other elements. This requires splitting the batch and parsing
    each object separately, a fallback that only runs for the few payloads that fail to parse as a whole.
    """

    def parse_element(element: Column, tagged_element: Column) -> Column:
        return when(tagged_element.startswith("{"), from_json(element, object_type))

    single_object = parse_document(text, object_type)
    return coalesce(
        parse_document(text, f"array<{object_type}>"),
        zip_with(
            parse_document(text, "array<string>"),
            from_json(tag_strings(text), "array<string>"),
            parse_element,
        ),
        when(single_object.isNotNull(), array(single_object)),
    )


def quote_non_integers(text: ColumnOrName, keys: Collection[str]) -> Column:
    """Quote numbers under ``keys`` that have a fraction or exponent, so the parser does not round them to doubles."""
    member_pattern = (
        rf'("(?:{"|".join(map(re.escape, keys))})"\s*+:\s*+)({_NON_INTEGER_PATTERN})'
    )
    return regexp_replace(text, member_pattern, '$1"$2"') if keys else as_column(text)


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string, including keys, with the string tag."""
    return regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1"')


def untag_value(value: ColumnOrName) -> Column:
    """Strip the tags from a value, returning the content of a string or the JSON text of any other type."""
    value = as_column(value)
    untagged_json = regexp_replace(
        value, _STRING_PATTERN.replace('"(', f'"{_STRING_TAG}(', 1), '"$1"'
    )
    return when(value.startswith(_STRING_TAG), substr(value, lit(2))).otherwise(
        untagged_json
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    type_by_prefix = create_map(
        *(lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return coalesce(
        try_element_at(type_by_prefix, left(value, lit(1))),
        when(isnotnull(value), "number"),
    )


def parse_tagged_array(value: Column) -> Column:
    """Parse a tagged array into its tagged elements; return null for any other value."""
    return when(value.startswith("["), from_json(value, "array<string>"))


def parse_tagged_object(value: Column) -> Column:
    """Parse a tagged object into a map that may contain duplicate keys; return null for any other value."""
    return when(
        ltrim(value, lit(" \t\r\n")).startswith("{"),
        from_json(value, "map<string, string>"),
    )


def to_member_map(parsed: ColumnOrName) -> Column:
    """Convert a parsed tagged object to a map from each untagged key to its last tagged value."""

    def deduplicate_keys(entries: Column, reversed_keys: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return index + array_position(reversed_keys, entry["key"]) == size(entries)

        return map_from_entries(
            transform(F.filter(entries, is_last_occurrence), _normalize_entry)
        )

    def build_map(tagged_map: Column) -> Column:
        return zip_with(
            array(map_entries(tagged_map)),
            array(reverse(map_keys(tagged_map))),
            deduplicate_keys,
        )[0]

    # Passing a value through a higher-order array function evaluates it once, however often it is referenced.
    return transform(array(parsed), build_map)[0]


def get_member(parsed: ColumnOrName, key: str) -> Column:
    """Return the tagged value for ``key`` in a parsed tagged object, or null if the key is missing."""
    matches = F.filter(
        map_entries(parsed), lambda entry: entry["key"] == _STRING_TAG + key
    )
    return try_element_at(transform(matches, _normalize_entry), lit(-1))["value"]


def get_tagged_member(payload: ColumnOrName, key: str, value: Column) -> Column:
    """Return the tagged form of ``value``, which was already extracted as a string from ``key`` in ``payload``.

    A value starting with ``[`` or ``{`` must be an array or object, unless a string in the payload could also start
    that way. The full payload is tagged and reparsed only in that ambiguous case and for scalars.
    """
    payload = as_column(payload)
    is_container = left(value, lit(1)).isin("[", "{") & ~payload.rlike(
        _CONTAINER_LIKE_STRING_PATTERN
    )
    return when(is_container, tag_strings(value)).otherwise(
        get_member(parse_tagged_object(tag_strings(payload)), key)
    )


def extract_fields(value: Column, *keys: str) -> Column:
    """Extract ``keys`` from a tagged object into a struct of tagged values. JSON null becomes SQL null."""
    tagged_schema, untagged_schema = (
        ", ".join(f"`{prefix}{key}` string" for key in keys)
        for prefix in (_STRING_TAG, "")
    )
    return from_json(value, tagged_schema).cast(f"struct<{untagged_schema}>")


def _normalize_entry(entry: Column) -> Column:
    key = substr(entry["key"], lit(2))
    value = coalesce(entry["value"], lit("null"))
    return struct(key.alias("key"), value.alias("value"))
