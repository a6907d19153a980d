"""Decode queue messages into typed records: parse payloads, explode batches, extract fields and cast.

No rows are dropped here. Invalid records carry an error code in ``fault``, so the load jobs,
quarantine and audits all apply the same validation rules. The codes are:

- ``bad_payload``: the message is not a well-formed JSON object (or array, for a batched feed)
- ``bad_element``: a batch element is not an object
- ``missing_time`` and ``bad_time``: the event timestamp is missing or unparseable
- ``empty_batch``: a placeholder row for a message that contains no records
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    format_string,
    from_json,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from logweir.functions import ColumnOrName
from logweir.functions.json import (
    parse_batch,
    parse_document,
    get_tagged_member,
    quote_non_integers,
)
from logweir.functions.numbers import truncate_to_integer
from logweir.functions.times import parse_iso_timestamp
from logweir.operators.columns import evaluate_once
from logweir.schemas import INT, TIME
from logweir.sources.feeds import DAY_LEVELS, MessageFeed


def is_rejected() -> Column:
    """Return a predicate for invalid records that no load job can use."""
    return col("fault").isNotNull() & (col("fault") != "empty_batch")


def is_event() -> Column:
    """Return a predicate for decoded events, with or without a valid timestamp."""
    return col("fault").isNull() | col("fault").isin("missing_time", "bad_time")


def event_schema_ddl(feed: MessageFeed, columns: Iterable[str]) -> str:
    """Build a DDL struct with a string field for each column's JSON key. The parser skips all other keys."""
    return (
        f"struct<{', '.join(f'`{feed.keys[column]}`: string' for column in columns)}>"
    )


def decode_objects(
    messages: DataFrame, schema_ddl: str, payload: ColumnOrName = "json"
) -> DataFrame:
    """Add ``event``: the payload parsed as a single JSON object, or null if it is anything else."""
    return messages.withColumn(
        "event", evaluate_once(parse_document(payload, schema_ddl))
    )


def decode_batches(
    messages: DataFrame, schema_ddl: str, payload: ColumnOrName = "json"
) -> DataFrame:
    """Add ``events``: the payload parsed as an array of JSON objects, or null if parsing fails."""
    return messages.withColumn("events", parse_batch(payload, schema_ddl))


def _explode_with_raw_json(batches: DataFrame) -> DataFrame:
    raw_elements = coalesce(from_json("json", "array<string>"), array("json"))
    return (
        batches.withColumns(
            {"texts": raw_elements, "json": when(col("unparsed"), col("json"))}
        )
        .select(
            "*",
            posexplode_outer(arrays_zip("events", "texts")).alias(
                "element_index", "pair"
            ),
        )
        .withColumns(
            {"event": col("pair.events"), "json": coalesce("pair.texts", "json")}
        )
        .drop("pair", "texts")
    )


def flatten_batches(batches: DataFrame, keep_json: bool = False) -> DataFrame:
    """Explode ``events`` into one row per element, with ``element_index``, ``event`` and ``fault``.

    With ``keep_json``, the ``json`` column holds only the element's raw JSON, to avoid copying a large
    batch payload onto every row. Otherwise the column is dropped.
    """
    batches = batches.withColumn("unparsed", isnull("events"))
    if keep_json:
        elements = _explode_with_raw_json(batches)
    else:
        elements = batches.drop("json").select(
            "*", posexplode_outer("events").alias("element_index", "event")
        )
    fault = (
        when(col("unparsed"), "bad_payload")
        .when(isnull("element_index"), "empty_batch")
        .when(isnull("event"), "bad_element")
    )
    return elements.withColumn("fault", fault).drop("events", "unparsed")


def decode_events(
    messages: DataFrame,
    feed: MessageFeed,
    schema_ddl: str,
    payload: ColumnOrName = "json",
    keep_json: bool = False,
) -> DataFrame:
    """Decode a feed's messages into one row per record, with ``element_index``, ``event`` and ``fault``."""
    if feed.batched:
        return flatten_batches(decode_batches(messages, schema_ddl, payload), keep_json)
    return decode_objects(messages, schema_ddl, payload).withColumns(
        {
            "element_index": lit(None).cast(INT),
            "fault": when(isnull("event"), "bad_payload"),
        }
    )


def lookup_fields(json_keys: Mapping[str, str]) -> list[Column]:
    """Return fields of ``event`` aliased to column names. Keys are case-sensitive, and a missing key yields null."""
    event = col("event")
    return [event.getField(key).alias(column) for column, key in json_keys.items()]


def extract_raw_records(
    messages: DataFrame,
    feed: MessageFeed,
    columns: Collection[str],
    keep_json: bool = False,
) -> DataFrame:
    """Return one row per record with source metadata, ``fault``, ``raw_time`` and the requested columns uncast."""
    json_keys = {
        column: key
        for column, key in feed.keys.items()
        if column in columns and column != "event_time"
    }
    nested_keys = {
        column: json_keys.pop(column) for column in feed.nested if column in json_keys
    }
    int_keys = [
        json_keys[f.name]
        for f in feed.record
        if f.name in json_keys and isinstance(f.dataType, IntegralType)
    ]
    schema_ddl = event_schema_ddl(feed, ["event_time", *json_keys, *nested_keys])
    events = decode_events(
        messages, feed, schema_ddl, quote_non_integers("json", int_keys), keep_json
    )
    for column, key in nested_keys.items():
        events = events.withColumn(
            column, evaluate_once(get_tagged_member("json", key, col("event")[key]))
        )
    return events.select(
        lit(feed.name).alias("feed"),
        lit(feed.lag_days).alias("lag_days"),
        *DAY_LEVELS,
        lit(None).cast(INT).alias("hour"),
        "message_id",
        "received_at",
        "element_index",
        "fault",
        *lookup_fields({"raw_time": feed.keys["event_time"], **json_keys}),
        *nested_keys,
        *(["json"] if keep_json else []),
    )


def cast_fields(records: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Cast raw JSON values to the types in ``schema``. Invalid values become null without affecting other columns."""
    fields = [field for field in schema if field.name in records.columns]
    int_fields = [field for field in fields if isinstance(field.dataType, IntegralType)]
    casts = {
        field.name: truncate_to_integer(field.name, field.dataType.simpleString())
        for field in int_fields
    }
    casts |= {
        field.name: parse_iso_timestamp(field.name)
        for field in fields
        if field.dataType == TIME
    }
    return records.withColumns(casts)


def with_event_time(
    records: DataFrame, parse_timestamp: Callable[[str], Column]
) -> DataFrame:
    """Parse ``raw_time`` into ``event_time``, recording failures in ``fault``."""
    time_fault = when(isnull("raw_time"), "missing_time").otherwise("bad_time")
    parsed = records.withColumn(
        "event_time", evaluate_once(parse_timestamp("raw_time"))
    )
    return parsed.withColumn(
        "fault", when(isnull("event_time"), coalesce("fault", time_fault))
    )


def to_typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``extract_raw_records`` output. Event time is parsed first so filters on it run before the other casts."""
    other_fields = [field for field in schema if field.name != "event_time"]
    return cast_fields(with_event_time(records, parse_iso_timestamp), other_fields)


def fail_on_rejected(records: DataFrame) -> DataFrame:
    """Add a lazy check that fails the query on the first rejected record, reporting its feed and fault."""
    error = raise_error(format_string("unreadable record in %s: %s", "feed", "fault"))
    checked_time = when(is_rejected(), error).otherwise(col("event_time"))
    return records.withColumn("event_time", evaluate_once(checked_time))
