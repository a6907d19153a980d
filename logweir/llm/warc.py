"""Read, build and write WARC records (ISO 28500). DataFrames hold the raw bytes in a ``record`` column."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    transform,
    translate,
    xxhash64,
)

from logweir.llm.frames import Columns, map_partitions
from logweir.llm.words import texts_as_bytes

CRLF = "\r\n"

_MAGIC = b"WARC/1."
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)

# The base32 alphabets used by ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def digest(content: Column) -> Column:
    """Return the labelled, base32-encoded SHA-1 digest used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return concat(lit("sha1:"), translate(digits, _CONV_DIGITS, _BASE32_DIGITS))


def record_id(*parts: Column) -> Column:
    """Derive a deterministic record id from ``parts``, so that it is stable across reruns and task retries."""
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(
        sha1(concat_ws("\n", *parts)), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def build_record(headers: Mapping[str, Column], block: Column) -> Column:
    """The bytes of a record with these headers, less the null ones, and the ``Content-Length`` of ``block``.

    Line breaks in a header's value become spaces, so that no value can pose as a header.
    """
    fields = {**headers, "Content-Length": octet_length(block).cast("string")}
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]", " "))
        for name, value in fields.items()
    ]
    header = concat_ws(CRLF, lit("WARC/1.1"), *lines, lit(CRLF))
    return concat(header.cast("binary"), block.cast("binary"), lit(2 * CRLF.encode()))


def write_records(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the non-null records to a new directory, as one WARC file per partition."""
    record = col("record")
    # The text writer passes arbitrary bytes through and restores the trailing line feed stripped here.
    lines = records.filter(record.isNotNull()).select(
        record.substr(lit(1), length(record) - 1).cast("string")
    )
    lines.write.text(output_dir, compression=compression, lineSep="\n")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at ``path``, without loading whole files into memory.

    Spark splits on every line that starts with the WARC magic bytes, and fragments within a record's declared length
    are rejoined. A gzipped file is read by one task. A plain file may have several input splits, and a record that
    embeds another record at a split boundary is truncated.
    """
    fragments = spark.read.text(path, lineSep="\n" + _MAGIC.decode())
    split = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split")
    return map_partitions(
        fragments.select(col("value").cast("binary"), split),
        _reassemble_records,
        "record binary",
    )


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    parts = []
    remaining_bytes = 0
    current_split = None
    for batch in batches:
        records = []
        for part, split in zip(texts_as_bytes(batch[0]), batch[1].to_numpy().tolist()):
            if parts and (remaining_bytes <= 0 or split != current_split):
                records.append(_join_record_parts(parts))
                parts = []
            part = (
                part
                if split != current_split and part.startswith(_MAGIC)
                else _MAGIC + part
            )
            remaining_bytes = (
                (remaining_bytes if parts else _declared_record_length(part))
                - len(part)
                - 1
            )
            parts.append(part)
            current_split = split
        yield [records]
    if parts:
        yield [[_join_record_parts(parts)]]


def _declared_record_length(first_part: bytes) -> int:
    header_length = first_part.find(b"\r\n\r\n")
    length_match = _CONTENT_LENGTH.search(first_part, 0, header_length)
    return header_length + 4 + int(length_match[1]) if length_match else 0


def _join_record_parts(parts: list[bytes]) -> bytes:
    record = b"\n".join(parts)
    return record + b"\n" if record.endswith(b"\r") else record
