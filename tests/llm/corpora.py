"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "doc",
    "text_hash",
    "count",
    "size",
    "line",
    "site",
    "words",
    "set_id",
    "ticket",
    "a.b",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from uniformly sampled words, so that two texts share almost no n-grams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_DOCS = (
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\r\n\x0b\x0c "),
    Doc(None, random_text(9004, 120)),
    Doc(9005, random_text(9005, 120), None, None),
    Doc(9006, random_text(9006, 120)),
    Doc(9006, random_text(9006, 120)),
    Doc(-9007, "Ünï CÖDE 語 😀 nul\x00byte \x1c İß " + "x" * 3000),
    Doc(2**62, random_text(9008, 60_000)),
    Doc(None, None, None, None),
)


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a three-partition DataFrame with ``PASSTHROUGH_COLUMNS`` and ``conflicting_columns`` set to "mine"."""
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], _SCHEMA)
    extra_columns = [
        lit("mine").alias(name) for name in (*PASSTHROUGH_COLUMNS, *conflicting_columns)
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def collect_checked_rows(result_df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that column names are unique and ``PASSTHROUGH_COLUMNS`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows


def load_sample_docs(data_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def load_sample_labels(data_dir: str, column: str) -> dict[int, int]:
    table = pq.read_table(f"{data_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
