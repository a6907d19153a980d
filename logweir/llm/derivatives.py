"""Derive WAT-style metadata records and WET-style plain-text records from WARC responses."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    lower,
    nullif,
    sha1,
    struct,
    to_json,
    when,
)

from logweir.llm.frames import Columns, add_columns
from logweir.llm.responses import RESPONSE_SCHEMA, read_response
from logweir.llm.warc import build_record, digest, record_id, write_records
from logweir.llm.words import texts_as_bytes
from logweir.scratch import working_tables

# Fallback WARC-Date for derived records whose source has no date.
_EPOCH = "1970-01-01T00:00:00Z"


def derive_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response in ``records``, plus a ``conversion`` record if it has text.

    The output columns are ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``source_digest``,
    ``block_digest``, ``problem`` and the serialised ``record``. Both record types carry the response's id, target URI,
    date and payload digest; the conversion also references the metadata record. The metadata is JSON containing the
    response's WARC and HTTP headers in order, including duplicates, and the page's title and links. Ids and dates are
    derived from the response, so the output is deterministic and duplicate responses produce duplicate records.

    A response that is truncated, fails digest validation or cannot be decoded gets no conversion, and its metadata
    reports the ``problem``. The same applies to a null or unparseable record, whose metadata has no source reference.
    Other record types, such as requests, are skipped. An empty page produces an empty conversion. Input columns other
    than ``record`` are dropped.
    """
    source = records.select(col("record").cast("binary"))
    parsed = add_columns(source, _parse_responses, RESPONSE_SCHEMA, "record")
    responses = parsed.filter(
        coalesce(lower(_get_warc_header("warc-type")) == "response", lit(True))
    ).withColumns(
        {
            "refers_to": _get_warc_header("warc-record-id"),
            "target_uri": _get_warc_header("warc-target-uri"),
            "date": _get_warc_header("warc-date"),
            "metadata_id": record_id(sha1("record")),
        }
    )
    record_structs = array(
        _build_derived_record(
            "metadata", "application/json", col("metadata_id"), _build_metadata_json()
        ),
        _build_derived_record(
            "conversion",
            "text/plain; charset=utf-8",
            record_id(col("metadata_id")),
            col("text"),
        ),
    )
    shared_columns = (
        "refers_to",
        "target_uri",
        "date",
        "metadata_id",
        "problem",
        col("payload_digest").alias("source_digest"),
    )
    blocks = responses.select(*shared_columns, inline(record_structs)).dropna(
        subset="block"
    )
    derived = blocks.withColumn("block_digest", digest(col("block")))
    headers = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": coalesce("date", lit(_EPOCH)),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Source-Payload-Digest": col("source_digest"),
        "WARC-Metadata-Record-ID": nullif("metadata_id", "record_id"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
    }
    output_columns = (
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_digest",
        "block_digest",
        "problem",
    )
    return derived.select(
        *output_columns, build_record(headers, col("block")).alias("record")
    )


def write_derivatives(records: DataFrame, output_dir: str) -> None:
    """Write the derived records as gzipped WARC files to new ``metadata`` and ``conversion`` subdirectories."""
    with working_tables(records.sparkSession) as materialize:
        derived = materialize(derive_records(records).select("warc_type", "record"))
        for warc_type in ("metadata", "conversion"):
            write_records(
                derived.filter(col("warc_type") == warc_type),
                f"{output_dir}/{warc_type}",
            )


def _parse_responses(records: pa.Array) -> Columns:
    return list(zip(*map(read_response, texts_as_bytes(records))))


def _get_warc_header(name: str) -> Column:
    return get(
        F.filter("warc_headers", lambda header: lower(header["name"]) == name), 0
    )["value"]


def _build_derived_record(
    warc_type: str, content_type: str, derived_id: Column, block: Column
) -> Column:
    type_fields = lit(warc_type).alias("warc_type"), lit(content_type).alias(
        "content_type"
    )
    return struct(*type_fields, derived_id.alias("record_id"), block.alias("block"))


def _build_metadata_json() -> Column:
    http = struct(
        "status",
        col("http_headers").alias("headers"),
        "payload_length",
        "payload_digest",
    )
    sections = when(col("status").isNotNull(), http), when(
        col("links").isNotNull(), struct("title", "links")
    )
    return to_json(
        struct(
            "warc_headers",
            "problem",
            sections[0].alias("http"),
            sections[1].alias("html"),
        )
    )
