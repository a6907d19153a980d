"""Parse a site report's ``plugins`` field, which is tagged JSON with a variable schema.

It may be an array of objects or a single object. Each key maps either to an object with the
plugin's slot (``pnum``) and name (``pname``), or to just the name, in which case the key is the slot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    flatten,
    lit,
    map_entries,
    map_values,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from logweir.functions import ColumnOrName, as_column
from logweir.functions.json import (
    parse_tagged_array,
    extract_fields,
    json_type,
    to_member_map,
    parse_tagged_object,
    untag_value,
)

_INTEGER = r"\A-?\d+\z"


def _parse_plugin_entry(key: Column, value: Column) -> Column:
    def build_entry(slot: Column, name: Column) -> Column:
        return struct(slot.alias("pnum"), name.alias("pname"))

    def untag_fields(fields: Column) -> Column:
        return build_entry(untag_value(fields["pnum"]), untag_value(fields["pname"]))

    null_string = lit(None).cast("string")
    return (
        when(
            value.startswith("{"),
            transform(array(extract_fields(value, "pnum", "pname")), untag_fields)[0],
        )
        .when(
            (json_type(value) == "string") | value.rlike(_INTEGER),
            build_entry(key, untag_value(value)),
        )
        .otherwise(build_entry(null_string, null_string))
    )


def has_plugin_list(plugins: ColumnOrName) -> Column:
    """Return whether a report's ``plugins`` value is an array or an object, even an empty one."""
    return coalesce(json_type(plugins).isin("array", "object"), lit(False))


def plugin_elements(plugins: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or wrap any other value in a one-element array."""
    return coalesce(parse_tagged_array(as_column(plugins)), array(plugins))


def plugin_map(element: ColumnOrName) -> Column:
    """Parse an element of ``plugin_elements`` into a map from key to ``pnum`` and ``pname``; null for non-objects."""
    return transform_values(
        to_member_map(parse_tagged_object(as_column(element))), _parse_plugin_entry
    )


def plugin_set(plugins: ColumnOrName) -> Column:
    """Return a report's distinct plugin names as a sorted array."""
    entries = transform(
        plugin_elements(plugins), lambda element: map_values(plugin_map(element))
    )
    return sort_array(
        array_distinct(array_compact(flatten(array_compact(entries))["pname"]))
    )


def sorted_entries(plugins_map: ColumnOrName) -> Column:
    """Convert a ``plugin_map`` to an array of entries sorted by key, which unlike a map can be compared and grouped."""

    def flatten_entry(entry: Column) -> Column:
        fields = [entry["value"][name].alias(name) for name in ("pnum", "pname")]
        return struct(entry["key"].alias("plugin_key"), *fields)

    return sort_array(transform(map_entries(plugins_map), flatten_entry))
